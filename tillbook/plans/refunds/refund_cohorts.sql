-- uses: current_orders, cohort_refunds
WITH cohorts AS (
    SELECT order_month, payment_currency, sum(gross) AS cohort_gross
    FROM current_orders
    WHERE order_month IS NOT NULL AND gross IS NOT NULL
    GROUP BY ALL
),
ages AS (
    SELECT order_month, payment_currency, age, count(paid) AS refunds, coalesce(sum(paid), 0) AS paid
    FROM (FROM cohort_refunds UNION ALL BY NAME SELECT order_month, payment_currency, 0 AS age FROM cohorts)
    GROUP BY ALL
)
SELECT
    ages.order_month,
    ages.payment_currency,
    age,
    cohort_gross,
    refunds,
    paid,
    sum(paid) OVER (PARTITION BY ages.order_month, ages.payment_currency ORDER BY age) AS cumulative_paid,
    cumulative_paid::DOUBLE / nullif(cohort_gross, 0)::DOUBLE AS cumulative_share
FROM ages
JOIN cohorts
    ON cohorts.order_month = ages.order_month
    AND cohorts.payment_currency IS NOT DISTINCT FROM ages.payment_currency
