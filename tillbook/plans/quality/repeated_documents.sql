-- uses: stored_orders, current_orders
SELECT repeated.*, gross AS current_gross
FROM (
    SELECT
        order_id,
        count(*) AS copies,
        count(DISTINCT raw_json) AS distinct_texts,
        min(loaded_at) AS first_loaded_at,
        max(loaded_at) AS last_loaded_at,
        min(refund_count) AS fewest_refunds,
        max(refund_count) AS most_refunds
    FROM stored_orders
    GROUP BY ALL
    HAVING copies > 1
) AS repeated
LEFT JOIN current_orders USING (order_id)
