-- uses: bookings
SELECT
    order_month_yyyymm,
    payment_currency,
    count(*) AS report_rows,
    sum(shown_gross) AS gross,
    sum(shown_tax) AS tax,
    sum(shown_net) AS net
FROM bookings
WHERE book = 'feed_only'
GROUP BY ALL
