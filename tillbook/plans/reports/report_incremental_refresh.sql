-- uses: bookings
SELECT
    order_month_yyyymm,
    payment_currency,
    count(*) FILTER (row_kind = 'order') AS order_rows,
    count(*) FILTER (row_kind = 'refund') AS refund_rows,
    sum(shown_gross) AS gross,
    sum(shown_tax) AS tax,
    sum(shown_net) AS net
FROM bookings
WHERE book = 'after_feed'
GROUP BY ALL
