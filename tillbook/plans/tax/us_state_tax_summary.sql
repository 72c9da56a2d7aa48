-- uses: closed_rows
SELECT *, (sum(orders) OVER year_to_date)::BIGINT AS ytd_orders, sum(net) OVER year_to_date AS ytd_net
FROM (
    SELECT
        order_month_yyyymm,
        shipping_state_code,
        payment_currency,
        count(*) FILTER (is_order) AS orders,
        sum(shown_gross) AS gross,
        sum(shown_tax) AS tax,
        sum(shown_net) AS net,
        sum(if(tax_rate = 0, shown_net, 0)) AS untaxed_net
    FROM closed_rows
    WHERE shipping_country_code = 'US' AND is_choose_tag = 0
    GROUP BY ALL
)
WINDOW year_to_date AS (
    PARTITION BY shipping_state_code, payment_currency, left(order_month_yyyymm, 4) ORDER BY order_month_yyyymm
)
