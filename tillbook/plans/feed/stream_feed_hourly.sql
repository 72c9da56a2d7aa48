-- uses: feed_events
SELECT
    to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS events,
    count(*) FILTER (is_valid AND NOT deleted) AS upserts,
    count(*) FILTER (deleted) AS deletes,
    count(*) FILTER (NOT is_valid) AS invalid,
    count(*) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS late,
    min(updated_at) AS oldest_updated_at
FROM feed_events
GROUP BY ALL
