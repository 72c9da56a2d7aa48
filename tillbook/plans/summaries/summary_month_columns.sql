-- uses: closed_sales
SELECT
    country_label,
    payment_currency,
    sum(if(order_month_yyyymm = '202501', shown_net, 0)) AS net_202501,
    sum(if(order_month_yyyymm = '202502', shown_net, 0)) AS net_202502,
    sum(if(order_month_yyyymm = '202503', shown_net, 0)) AS net_202503,
    sum(if(order_month_yyyymm = '202504', shown_net, 0)) AS net_202504,
    sum(if(order_month_yyyymm = '202505', shown_net, 0)) AS net_202505,
    sum(if(order_month_yyyymm = '202506', shown_net, 0)) AS net_202506,
    sum(if(order_month_yyyymm = '202507', shown_net, 0)) AS net_202507,
    sum(if(order_month_yyyymm = '202508', shown_net, 0)) AS net_202508,
    sum(shown_net) AS net_total
FROM closed_sales
GROUP BY ALL
