-- uses: checked_changes
SELECT
    shipping_country_code,
    zip_ini,
    zip_fin,
    coalesce(new_rate, standard_rate) AS standard_rate,
    coalesce(new_date, updated_date) AS updated_date,
    CASE WHEN change_id IS NULL THEN 'kept' WHEN standard_rate IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM vat_rates
FULL JOIN (
    SELECT *
    FROM checked_changes
    WHERE fault IS NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY shipping_country_code, zip_ini, zip_fin)
) USING (shipping_country_code, zip_ini, zip_fin)
