-- uses: current_orders, checked_changes
WITH starts AS (
    SELECT shipping_country_code, zip_ini, zip_fin, NULL::DATE AS valid_from, standard_rate
    FROM vat_rates
    UNION ALL
    SELECT shipping_country_code, zip_ini, zip_fin, new_date, arg_max(new_rate, change_id)
    FROM checked_changes
    WHERE fault IS NULL
    GROUP BY ALL
),
periods AS (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY shipping_country_code, zip_ini, zip_fin ORDER BY valid_from NULLS FIRST
    ) AS valid_to
    FROM starts
)
SELECT
    order_id,
    order_at::DATE AS order_day,
    current_orders.shipping_country_code,
    zip_ini,
    zip_fin,
    valid_from,
    valid_to,
    standard_rate,
    tax_rate AS charged_rate,
    tax_rate <> standard_rate AS rate_differs
FROM current_orders
LEFT JOIN periods
    ON periods.shipping_country_code = current_orders.shipping_country_code
    AND postcode_number BETWEEN zip_ini AND zip_fin
    AND (valid_from IS NULL OR valid_from <= order_at::DATE)
    AND (valid_to IS NULL OR order_at::DATE < valid_to)
WHERE order_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY zip_fin::HUGEINT - zip_ini, zip_ini) = 1
