-- uses: stored_orders, current_orders, newest_events, orders_after_feed
-- The four sets of documents that reports are built from.
SELECT book, order_id, parsed.*
FROM (
    SELECT 'stored' AS book, order_id, text_id FROM stored_orders
    UNION ALL SELECT 'before_feed', order_id, text_id FROM current_orders
    UNION ALL SELECT 'after_feed', order_id, text_id FROM orders_after_feed
    UNION ALL SELECT 'feed_only', order_id, text_id FROM newest_events
)
JOIN parsed USING (text_id)
WHERE order_month IS NOT NULL
