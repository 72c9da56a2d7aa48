-- uses: orders_after_feed, texts
SELECT order_id, outcome, event_id, version_at, raw_json
FROM orders_after_feed
JOIN texts USING (text_id)
