-- uses: stored_orders, rated_texts
SELECT shipping_country_code, outcome, count(*) AS documents, count(DISTINCT postcode_number) AS postcodes
FROM (
    SELECT *, CASE
        WHEN shipping_country_code IS NULL THEN 'no_country'
        WHEN shipping_country_code NOT IN (SELECT shipping_country_code FROM vat_rates) THEN 'country_not_listed'
        WHEN postcode_number IS NULL THEN 'postcode_too_long'
        WHEN ranges IS NULL THEN 'no_range'
        WHEN ranges > 1 THEN 'several_ranges'
        WHEN postcode_number = -1 THEN 'no_postcode'
        ELSE 'one_range'
    END AS outcome
    FROM stored_orders
    LEFT JOIN rated_texts USING (text_id)
    WHERE usable
)
GROUP BY ALL
