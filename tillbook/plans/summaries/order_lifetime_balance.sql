-- uses: closed_rows
SELECT
    order_id,
    payment_currency,
    min(order_month_yyyymm) AS first_month,
    max(order_month_yyyymm) AS last_month,
    count(*) FILTER (is_order) AS order_rows,
    count(*) FILTER (NOT is_order) AS refund_rows,
    sum(shown_gross) AS gross,
    sum(shown_tax) AS tax,
    sum(shown_net) AS net,
    CASE
        WHEN order_rows = 0 THEN 'refund_only'
        WHEN gross < 0 THEN 'negative'
        WHEN gross = 0 THEN 'zero'
        ELSE 'positive'
    END AS standing
FROM closed_rows
GROUP BY order_id, payment_currency
