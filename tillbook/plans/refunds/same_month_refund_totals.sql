-- uses: stored_orders, refunds, transactions, pooled_refunds
WITH of_month AS (FROM stored_orders WHERE order_month = '202509')
SELECT
    order_id,
    coalesce(reported_amount, 0) AS refund_amount,
    coalesce(reported_tax, 0) AS refund_tax,
    coalesce(paying.first_at, listed.first_at) AS first_refund_at,
    coalesce(paying.last_at, listed.last_at) AS last_refund_at,
    coalesce(operations, 0)::INT AS refund_ops_count
FROM (SELECT DISTINCT order_id FROM of_month)
LEFT JOIN (FROM pooled_refunds WHERE book = 'stored' AND order_month = '202509') USING (order_id)
LEFT JOIN (
    SELECT order_id, min(refund_at) AS first_at, max(refund_at) AS last_at
    FROM of_month
    JOIN refunds USING (text_id)
    WHERE refund_month = '202509'
    GROUP BY ALL
) AS listed USING (order_id)
LEFT JOIN (
    SELECT
        order_id,
        min(refund_at) AS first_at,
        max(refund_at) AS last_at,
        count(DISTINCT transaction_id) AS operations
    FROM of_month
    JOIN transactions USING (text_id)
    WHERE refund_month = '202509' AND paying
    GROUP BY ALL
) AS paying USING (order_id)
