-- uses: corrected_bookings
WITH quotes AS (
    SELECT payment_currency, order_month, sum(at_home)::DOUBLE / sum(subtotal)::DOUBLE AS rate
    FROM (
        SELECT *, list_transform([doc -> '$.subtotal_price_set.shop_money.amount'], $read_number)[1] AS at_home
        FROM current_orders
    )
    WHERE subtotal > 0 AND at_home > 0 AND (doc ->> '$.subtotal_price_set.shop_money.currency_code') = 'EUR'
    GROUP BY ALL
),
booked AS (
    SELECT order_month_yyyymm, payment_currency, sum(shown_gross) AS gross, sum(shown_tax) AS tax, sum(shown_net) AS net
    FROM corrected_bookings
    GROUP BY ALL
)
SELECT
    booked.*,
    if(booked.payment_currency = 'EUR', order_month_yyyymm, order_month) AS rate_month,
    if(booked.payment_currency = 'EUR', 1, rate) AS exchange_rate,
    gross::DOUBLE * exchange_rate AS home_gross,
    tax::DOUBLE * exchange_rate AS home_tax,
    net::DOUBLE * exchange_rate AS home_net
FROM booked
LEFT JOIN quotes ON quotes.payment_currency = booked.payment_currency AND order_month <= order_month_yyyymm
QUALIFY row_number() OVER (PARTITION BY order_month_yyyymm, booked.payment_currency ORDER BY order_month DESC) = 1
