-- uses: stored_orders, refunds
SELECT
    order_id,
    refund_id,
    refund_at,
    refund_month,
    order_month,
    payment_currency,
    paying_transactions,
    paid,
    refund_tax,
    CASE
        WHEN refund_month = order_month THEN 'same_month'
        WHEN refund_month > order_month THEN 'later_month'
        WHEN refund_month < order_month THEN 'earlier_month'
    END AS timing
FROM stored_orders
JOIN refunds USING (text_id)
