-- uses: current_orders, rated_texts, merged_rates
SELECT
    shipping_country_code,
    payment_currency,
    standard_rate AS old_rate,
    new_rate,
    count(*) AS orders,
    coalesce(sum(gross), 0) AS gross
FROM current_orders
LEFT JOIN rated_texts USING (text_id)
LEFT JOIN (
    SELECT order_id, first(standard_rate ORDER BY zip_fin::HUGEINT - zip_ini, zip_ini) AS new_rate
    FROM current_orders
    JOIN merged_rates USING (shipping_country_code)
    WHERE postcode_number BETWEEN zip_ini AND zip_fin
    GROUP BY ALL
) USING (order_id)
WHERE standard_rate IS DISTINCT FROM new_rate
GROUP BY ALL
