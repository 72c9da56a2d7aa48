-- uses: current_orders, newest_events
WITH applying AS (
    SELECT newest_events.*, loaded_at
    FROM newest_events
    LEFT JOIN current_orders USING (order_id)
    WHERE loaded_at IS NULL OR updated_at >= loaded_at
)
SELECT order_id, if(loaded_at IS NULL, 'inserted', 'updated') AS outcome, event_id, updated_at AS version_at, text_id
FROM applying
WHERE NOT deleted
UNION ALL
SELECT order_id, 'kept', NULL, loaded_at, text_id
FROM current_orders
ANTI JOIN applying USING (order_id)
