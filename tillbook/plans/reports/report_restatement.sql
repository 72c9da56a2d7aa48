-- uses: bookings
SELECT
    order_id,
    order_month_yyyymm,
    payment_currency,
    sum(if(book = 'before_feed', shown_gross, 0)) AS gross_before,
    sum(if(book = 'after_feed', shown_gross, 0)) AS gross_after,
    sum(if(book = 'after_feed', shown_tax, -shown_tax)) AS tax_change,
    sum(if(book = 'after_feed', shown_net, -shown_net)) AS net_change
FROM bookings
WHERE book IN ('before_feed', 'after_feed') AND order_month_yyyymm <= '202510' AND is_choose_tag = 0
GROUP BY ALL
HAVING gross_before <> gross_after OR tax_change <> 0 OR net_change <> 0
