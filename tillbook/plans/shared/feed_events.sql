-- uses: parsed
SELECT
    event_id,
    order_id,
    updated_at,
    received_at,
    change_type = 'delete' AS deleted,
    deleted OR (change_type = 'upsert' AND usable) AS is_valid,
    parsed.*
FROM (SELECT DISTINCT * FROM order_updates) AS feed
JOIN parsed ON if(change_type = 'upsert', feed.raw_json, NULL) IS NOT DISTINCT FROM parsed.raw_json
