-- uses: feed_events, stored_orders, refunds
SELECT
    order_id,
    refund_id,
    event_id AS first_event_id,
    received_at,
    refund_month,
    payment_currency,
    paid,
    refund_tax
FROM feed_events
JOIN refunds USING (text_id)
ANTI JOIN (SELECT order_id, refund_id FROM stored_orders JOIN refunds USING (text_id)) USING (order_id, refund_id)
WHERE refund_id IS NOT NULL AND refund_month <= '202510'
QUALIFY row_number() OVER (PARTITION BY order_id, refund_id ORDER BY event_id, refund_no) = 1
