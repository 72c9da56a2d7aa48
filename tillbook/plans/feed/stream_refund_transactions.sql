-- uses: feed_events, transactions
SELECT
    order_id,
    transaction_id,
    event_id AS first_event_id,
    refund_id,
    refund_at,
    amount,
    transaction_currency,
    paying
FROM feed_events
JOIN transactions USING (text_id)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, transaction_id ORDER BY event_id, refund_no, transaction_no) = 1
