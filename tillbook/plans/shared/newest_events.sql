-- uses: feed_events
SELECT *
FROM feed_events
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, event_id DESC) = 1
