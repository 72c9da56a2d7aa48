-- uses: current_orders
WITH RECURSIVE links AS (
    SELECT child.order_id, child.order_month, parent.order_id AS parent_id
    FROM current_orders AS child
    LEFT JOIN current_orders AS parent ON parent.order_id::VARCHAR = (child.doc ->> 'replaces_order_id')
),
descendants AS (
    SELECT order_id, order_id AS root_order_id, 0 AS chain_depth, order_month AS root_month
    FROM links
    WHERE parent_id IS NULL
    UNION ALL
    SELECT links.order_id, root_order_id, chain_depth + 1, root_month
    FROM descendants
    JOIN links ON links.parent_id = descendants.order_id
)
SELECT
    order_id,
    root_order_id,
    chain_depth,
    nullif(count(root_order_id) OVER (PARTITION BY root_order_id), 0) AS family_orders,
    root_month
FROM links
LEFT JOIN descendants USING (order_id)
