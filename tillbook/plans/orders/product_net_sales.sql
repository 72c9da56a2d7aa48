-- uses: corrected_bookings
WITH items AS (
    SELECT
        order_id,
        item ->> 'sku' AS sku,
        list_transform([item -> 'quantity'], $read_number)[1] AS quantity,
        list_transform([item -> 'price'], $read_number)[1] AS price
    FROM (SELECT order_id, unnest(json_extract(doc, '$.line_items[*]')) AS item FROM current_orders)
),
shares AS (
    SELECT *, quantity::DOUBLE * price / sum(quantity::DOUBLE * price) OVER (PARTITION BY order_id) AS part
    FROM items
    WHERE quantity > 0 AND price > 0
)
SELECT
    order_month_yyyymm,
    payment_currency,
    sku,
    count(DISTINCT order_id) FILTER (row_kind = 'order') AS orders,
    coalesce(sum(quantity) FILTER (row_kind = 'order'), 0) AS units,
    sum(if(row_kind = 'order', shown_net::DOUBLE * coalesce(part, 1), 0)) AS sales_net,
    sum(if(row_kind = 'refund', shown_net::DOUBLE * coalesce(part, 1), 0)) AS refund_net
FROM corrected_bookings
LEFT JOIN shares USING (order_id)
GROUP BY ALL
