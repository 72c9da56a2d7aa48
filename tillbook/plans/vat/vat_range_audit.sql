SELECT
    shipping_country_code,
    'overlap' AS finding,
    greatest(one.zip_ini, other.zip_ini) AS zip_from,
    least(one.zip_fin, other.zip_fin) AS zip_to,
    one.standard_rate <> other.standard_rate AS rates_differ
FROM vat_rates AS one
JOIN vat_rates AS other USING (shipping_country_code)
WHERE [one.zip_ini, one.zip_fin] < [other.zip_ini, other.zip_fin] AND zip_from <= zip_to
UNION ALL
SELECT shipping_country_code, 'gap', zip_from::BIGINT, zip_to::BIGINT, NULL
FROM (
    SELECT
        shipping_country_code,
        greatest(-1, 1 + max(zip_fin::HUGEINT) OVER (
            PARTITION BY shipping_country_code ORDER BY zip_ini ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS zip_from,
        least(999999999, zip_ini::HUGEINT - 1) AS zip_to
    FROM (
        SELECT shipping_country_code, zip_ini, zip_fin FROM vat_rates
        UNION
        SELECT shipping_country_code, 1000000000, 1000000000 FROM vat_rates
    )
)
WHERE zip_from <= zip_to
