-- uses: newest_events, refunds
SELECT
    order_id,
    event_id,
    updated_at,
    order_month,
    payment_currency,
    gross,
    refund_count,
    coalesce(sum(paid), 0) AS total_paid
FROM newest_events
LEFT JOIN refunds USING (text_id)
WHERE NOT deleted
GROUP BY ALL
