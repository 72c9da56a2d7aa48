-- uses: stored_orders, refunds
SELECT order_id, refund_id, refund_at AS refund_created_at, count(*) AS listings, sum(stated_tax) AS refund_tax
FROM stored_orders
JOIN refunds USING (text_id)
WHERE order_month = '202509' AND refund_month = '202509'
GROUP BY ALL
