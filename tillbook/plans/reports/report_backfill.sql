-- uses: bookings
SELECT
    order_id,
    order_month_yyyymm,
    row_kind,
    payment_currency,
    shown_gross AS shown_gross_presentment,
    shown_tax AS shown_tax_presentment,
    shown_net AS shown_net_presentment
FROM bookings
WHERE book = 'stored'
