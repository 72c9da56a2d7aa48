-- uses: corrected_bookings
SELECT
    order_id,
    row_kind,
    refund_id,
    payment_currency,
    shown_gross AS shown_gross_presentment,
    shown_tax AS shown_tax_presentment,
    shown_net AS shown_net_presentment
FROM corrected_bookings
WHERE order_month_yyyymm = '202509'
