-- uses: current_orders, shipping_lines
SELECT
    order_month,
    payment_currency,
    title,
    count(*) AS shipping_lines,
    count(*) FILTER (charge = 0) AS free_lines,
    count(*) FILTER (charge IS NULL) AS unpriced_lines,
    count(*) FILTER (discounted_price <> list_price - allocated) AS conflicting_lines,
    coalesce(sum(list_price), 0) AS list_price,
    coalesce(sum(charge), 0) AS charged,
    coalesce(sum(list_price - charge), 0) AS discount
FROM current_orders
JOIN shipping_lines USING (text_id)
WHERE order_month IS NOT NULL
GROUP BY ALL
