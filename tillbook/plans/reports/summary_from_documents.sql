-- uses: bookings
SELECT * REPLACE ($market_label AS shipping_country_code)
FROM (
    SELECT
        order_month_yyyymm, shipping_country_code, payment_currency, is_rever_tag, is_ownbrand_tag, is_mirakl_tag,
        sum(shown_tax) AS tax, sum(shown_gross) AS gross, sum(shown_net) AS net
    FROM bookings
    WHERE book = 'stored' AND order_month_yyyymm BETWEEN '202501' AND '202508' AND is_choose_tag = 0
    GROUP BY ALL
)
