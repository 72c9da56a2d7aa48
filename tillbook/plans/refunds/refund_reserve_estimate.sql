-- uses: current_orders, cohort_refunds
WITH cohort_ages AS (
    SELECT *, strptime(order_month, '%Y%m') + to_months(age) <= DATE '2025-10-01' AS reached
    FROM (
        SELECT order_month, payment_currency, sum(gross) AS cohort_gross, unnest([1, 2, 3, 4]) AS age
        FROM current_orders
        WHERE order_month <= '202510' AND payment_currency IS NOT NULL AND gross IS NOT NULL
        GROUP BY order_month, payment_currency
    )
    LEFT JOIN (
        SELECT order_month, payment_currency, age, sum(paid) AS paid FROM cohort_refunds GROUP BY ALL
    ) USING (order_month, payment_currency, age)
),
shares AS (
    SELECT payment_currency, age, sum(paid)::DOUBLE / nullif(sum(cohort_gross), 0)::DOUBLE AS paid_share
    FROM cohort_ages
    WHERE reached
    GROUP BY ALL
)
SELECT
    order_month,
    payment_currency,
    cohort_gross,
    (count(*) FILTER (NOT reached))::INT AS open_ages,
    cohort_gross::DOUBLE * coalesce(sum(paid_share) FILTER (NOT reached), 0) AS reserve
FROM cohort_ages
LEFT JOIN shares USING (payment_currency, age)
GROUP BY order_month, payment_currency, cohort_gross
