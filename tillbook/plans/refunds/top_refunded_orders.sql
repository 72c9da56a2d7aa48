-- uses: current_orders, refunds
SELECT
    refund_month,
    payment_currency,
    (row_number() OVER (PARTITION BY refund_month, payment_currency ORDER BY paid DESC, order_id))::INT AS place,
    order_id,
    order_month,
    gross,
    refunds,
    paid
FROM (
    SELECT refund_month, payment_currency, order_id, order_month, gross, count(*)::INT AS refunds, sum(paid) AS paid
    FROM current_orders
    JOIN refunds USING (text_id)
    WHERE refund_month IS NOT NULL AND payment_currency IS NOT NULL
    GROUP BY ALL
)
WHERE paid > 0
QUALIFY place <= 10
