-- uses: current_orders, rated_texts
SELECT
    order_id,
    order_month,
    shipping_country_code,
    postcode_number,
    payment_currency,
    gross,
    tax,
    tax_rate AS charged_rate,
    standard_rate AS table_rate,
    CASE WHEN tax_rate = 0 THEN 'untaxed' WHEN tax_rate < standard_rate THEN 'too_low' ELSE 'too_high' END AS finding
FROM current_orders
JOIN rated_texts USING (text_id)
WHERE tax_rate <> standard_rate
