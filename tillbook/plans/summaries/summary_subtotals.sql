-- uses: closed_sales
SELECT
    total_level,
    payment_currency,
    if(total_level LIKE 'month%', order_month_yyyymm, NULL) AS order_month_yyyymm,
    if(total_level LIKE '%country', country_label, NULL) AS country_label,
    count(*) AS report_rows,
    sum(shown_tax) AS tax,
    sum(shown_gross) AS gross,
    sum(shown_net) AS net
FROM (SELECT *, unnest(['month_country', 'month', 'country', 'total']) AS total_level FROM closed_sales)
GROUP BY ALL
