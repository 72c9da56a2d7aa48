-- uses: closed_sales
SELECT * REPLACE ($market_label AS shipping_country_code)
FROM (
    SELECT
        order_month_yyyymm, shipping_country_code, payment_currency, is_rever_tag, is_ownbrand_tag, is_mirakl_tag,
        sum(shown_tax) AS tax, sum(shown_gross) AS gross, sum(shown_net) AS net
    FROM closed_sales
    GROUP BY ALL
)
