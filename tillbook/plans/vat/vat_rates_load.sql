-- uses: checked_changes
SELECT
    change_id,
    shipping_country_code,
    zip_ini,
    zip_fin,
    if(status = 'loaded', new_rate, NULL) AS standard_rate,
    if(status = 'loaded', new_date, NULL) AS updated_date,
    status
FROM (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY shipping_country_code, zip_ini, zip_fin, fault ORDER BY change_id) = 1,
        'loaded',
        'duplicate_key'
    )) AS status
    FROM checked_changes
)
