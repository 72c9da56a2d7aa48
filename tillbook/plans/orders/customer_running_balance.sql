-- uses: current_orders, refunds
WITH sales AS (
    FROM current_orders WHERE customer_id IS NOT NULL AND gross IS NOT NULL AND order_at IS NOT NULL
)
SELECT
    *,
    sum(amount) OVER (PARTITION BY customer_id, payment_currency ORDER BY entry_at, order_id, entry_no) AS balance
FROM (
    SELECT customer_id, payment_currency, order_id, 0 AS entry_no, order_at AS entry_at, gross AS amount
    FROM sales
    UNION ALL
    SELECT customer_id, payment_currency, order_id, refund_no, refund_at, -paid
    FROM sales
    JOIN refunds USING (text_id)
    WHERE refund_at IS NOT NULL
)
