-- uses: parsed
SELECT text_id, zip_ini, zip_fin, standard_rate, count(*) OVER (PARTITION BY text_id) AS ranges
FROM parsed
JOIN vat_rates USING (shipping_country_code)
WHERE postcode_number BETWEEN zip_ini AND zip_fin
QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY zip_fin::HUGEINT - zip_ini, zip_ini) = 1
