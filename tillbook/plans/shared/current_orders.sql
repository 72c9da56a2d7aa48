-- uses: stored_orders
SELECT *
FROM stored_orders
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY loaded_at DESC, raw_json DESC, customer_id DESC NULLS LAST
) = 1
