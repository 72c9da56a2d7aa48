-- Each different text of the stored documents and the feed; doc is null unless it is a JSON object.
SELECT
    row_number() OVER () AS text_id,
    raw_json,
    CASE WHEN json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_json AS JSON) END AS doc
FROM (SELECT raw_json FROM json_orders UNION SELECT raw_json FROM order_updates UNION SELECT NULL)
