SELECT DISTINCT
    change_id,
    shipping_country_code,
    zip_ini,
    zip_fin,
    TRY_CAST(round(standard_rate, 4) AS DECIMAL(5, 4)) AS new_rate,
    coalesce(updated_date, DATE '2025-12-01') AS new_date,
    CASE
        WHEN shipping_country_code IS NULL OR zip_ini IS NULL OR zip_fin IS NULL OR standard_rate IS NULL
            THEN 'null_value'
        WHEN length(shipping_country_code) <> 2 THEN 'bad_country'
        WHEN abs(round(standard_rate, 4)) >= 10 THEN 'bad_rate'
        WHEN zip_ini > zip_fin THEN 'reversed_range'
    END AS fault
FROM vat_rate_changes
