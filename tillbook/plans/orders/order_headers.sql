-- uses: stored_orders, headers
SELECT
    order_id,
    order_name,
    order_at,
    order_month AS order_month_yyyymm,
    order_date,
    shipping_country_code,
    shipping_state_code,
    payment_currency,
    tax_rate,
    COLUMNS('^is_.+_tag$'),
    tags,
    payment_gateway_names,
    order_note
FROM stored_orders
JOIN headers USING (text_id)
