-- uses: merged_rates
SELECT shipping_country_code, zip_ini, zip_fin, standard_rate, updated_date, outcome
FROM merged_rates
