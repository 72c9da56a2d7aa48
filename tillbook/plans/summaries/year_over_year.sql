-- uses: closed_rows
WITH monthly AS (
    SELECT
        order_month_yyyymm,
        shipping_country_code,
        payment_currency,
        json_array(shipping_country_code, payment_currency) AS market,
        strptime(order_month_yyyymm, '%Y%m') AS month_start,
        sum(shown_net) AS net
    FROM closed_rows
    WHERE is_choose_tag = 0
    GROUP BY ALL
)
SELECT
    this.* EXCLUDE (market, month_start),
    last_month.net AS net_previous_month,
    last_year.net AS net_previous_year,
    if(last_year.net > 0, (this.net - last_year.net)::DOUBLE / last_year.net::DOUBLE, NULL) AS yearly_growth
FROM monthly AS this
LEFT JOIN monthly AS last_month
    ON last_month.market = this.market AND last_month.month_start + INTERVAL 1 MONTH = this.month_start
LEFT JOIN monthly AS last_year
    ON last_year.market = this.market AND last_year.month_start + INTERVAL 1 YEAR = this.month_start
