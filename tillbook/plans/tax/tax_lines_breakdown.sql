-- uses: current_orders
SELECT
    order_month,
    shipping_country_code,
    payment_currency,
    line[1] AS line_rate,
    count(*) AS tax_lines,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(line[2]), 0) AS line_tax,
    coalesce(sum(line[2]) FILTER (coalesce(line[1], 0) <> tax_rate), 0) AS misfiled_tax
FROM (
    SELECT
        *,
        list_transform(json_extract(entry, ['$.rate', '$.price_set.presentment_money.amount']), $read_number) AS line
    FROM (SELECT *, unnest(json_extract(doc, '$.tax_lines[*]')) AS entry FROM current_orders)
)
WHERE order_month IS NOT NULL
GROUP BY ALL
