-- uses: stored_orders
WITH RECURSIVE walk AS (
    SELECT row_id, NULL::VARCHAR AS json_path, doc AS node FROM stored_orders WHERE usable
    UNION ALL
    SELECT
        row_id,
        if(json_type(node) = 'ARRAY', json_path || '[]', concat_ws('.', json_path, child.key)),
        child.value
    FROM walk, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT
    json_path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'list'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS kind,
    count(*) AS occurrences,
    count(DISTINCT row_id) AS documents
FROM walk
WHERE json_path IS NOT NULL
GROUP BY ALL
