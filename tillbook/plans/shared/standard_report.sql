-- uses: bookings
SELECT
    order_id,
    order_name,
    order_month_yyyymm,
    order_date,
    shipping_country_code,
    shipping_state_code,
    payment_currency,
    if(row_kind = 'order' AND shown_gross = 0, 0, tax_rate) AS tax_rate,
    if(row_kind = 'order', subtotal, NULL) AS subtotal_presentment_original,
    if(row_kind = 'order', shipping, NULL) AS shipping_presentment_original,
    if(row_kind = 'order', tax, NULL) AS tax_presentment_original,
    if(row_kind = 'order', gross, NULL) AS gross_presentment_original,
    if(row_kind = 'order', net, NULL) AS net_presentment_original,
    shown_gross AS shown_gross_presentment,
    shown_tax AS shown_tax_presentment,
    shown_net AS shown_net_presentment,
    COLUMNS('^is_.+_tag$'),
    tags,
    payment_gateway_names,
    order_note,
    strftime(refund_at, '%d/%m/%Y') AS same_month_refund_date,
    strftime(refund_at, '%Y%m') AS same_month_refund_yyyymm,
    shown_refund AS same_month_refund_amount_presentment
FROM bookings
WHERE book = 'stored'
