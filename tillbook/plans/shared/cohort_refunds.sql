-- uses: current_orders, refunds
SELECT order_month, payment_currency, date_diff('month', order_at, refund_at)::INT AS age, paid
FROM current_orders
JOIN refunds USING (text_id)
WHERE gross IS NOT NULL AND age IS NOT NULL
