-- uses: current_orders, feed_events
SELECT
    order_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to,
    event_id,
    deleted,
    gross,
    refund_count
FROM (
    FROM (
        SELECT order_id, updated_at AS valid_from, event_id, deleted, gross, refund_count
        FROM feed_events
        WHERE is_valid
        UNION ALL
        SELECT order_id, loaded_at, NULL, false, gross, refund_count
        FROM current_orders
    )
    QUALIFY row_number() OVER (PARTITION BY order_id, valid_from ORDER BY event_id DESC NULLS LAST) = 1
)
