-- uses: texts
SELECT
    *,
    refund ->> 'id' AS refund_id,
    list_transform([refund ->> 'created_at'], $read_time)[1] AS refund_at,
    strftime(refund_at, '%Y%m') AS refund_month
FROM (
    SELECT text_id, unnest(entries) AS refund, generate_subscripts(entries, 1)::INT AS refund_no
    FROM (SELECT text_id, json_extract(doc, '$.refunds[*]') AS entries FROM texts)
)
