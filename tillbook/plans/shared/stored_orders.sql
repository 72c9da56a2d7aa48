-- uses: parsed
SELECT row_number() OVER () AS row_id, order_id, customer_id, loaded_at, parsed.*
FROM json_orders
JOIN parsed ON json_orders.raw_json IS NOT DISTINCT FROM parsed.raw_json
