-- uses: stored_orders, transactions
SELECT order_id, transaction_id, amount AS amount_presentment, refund_at AS refund_created_at
FROM stored_orders
JOIN transactions USING (text_id)
WHERE order_month = '202509' AND refund_month = '202509' AND paying
