-- uses: current_orders, refunds
WITH movements AS (
    FROM (
        SELECT payment_currency, order_at::DATE AS calendar_day, order_id, gross
        FROM current_orders
        UNION ALL BY NAME
        SELECT payment_currency, refund_at::DATE AS calendar_day, paid
        FROM current_orders
        JOIN refunds USING (text_id)
    )
    WHERE payment_currency IS NOT NULL AND calendar_day IS NOT NULL
),
calendar AS (
    SELECT payment_currency, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS calendar_day
    FROM (
        SELECT payment_currency, min(calendar_day) AS first_day, max(calendar_day) AS last_day
        FROM movements
        GROUP BY ALL
    )
)
SELECT
    *,
    sum(gross - paid) OVER (
        PARTITION BY payment_currency, date_trunc('month', calendar_day) ORDER BY calendar_day
    ) AS month_to_date
FROM (
    SELECT
        payment_currency,
        calendar_day,
        count(order_id) AS orders,
        count(paid) AS refunds,
        coalesce(sum(gross), 0) AS gross,
        coalesce(sum(paid), 0) AS paid
    FROM calendar
    LEFT JOIN movements USING (payment_currency, calendar_day)
    GROUP BY ALL
)
