-- uses: closed_rows
SELECT
    strftime(booked_on, '%YQ') || quarter(booked_on) AS booked_quarter,
    strftime(sold_on, '%YQ') || quarter(sold_on) AS sale_quarter,
    shipping_country_code,
    payment_currency,
    tax_rate::DECIMAL(38, 6) AS tax_rate,
    count(*) AS report_rows,
    sum(shown_net) AS net,
    sum(shown_tax) AS tax
FROM (
    SELECT *, strptime(order_month_yyyymm, '%Y%m') AS booked_on, strptime(order_date, '%d/%m/%Y') AS sold_on
    FROM closed_rows
    WHERE is_choose_tag = 0 AND shipping_country_code IN (SELECT shipping_country_code FROM vat_rates)
)
GROUP BY ALL
