-- uses: closed_rows
WITH RECURSIVE monthly AS (
    SELECT
        shipping_country_code,
        payment_currency,
        order_month_yyyymm,
        sum(shown_tax) AS month_tax,
        dense_rank() OVER (ORDER BY shipping_country_code, payment_currency) AS account,
        row_number() OVER (PARTITION BY shipping_country_code, payment_currency ORDER BY order_month_yyyymm) AS step
    FROM closed_rows
    WHERE is_choose_tag = 0 AND shipping_country_code IS NOT NULL
    GROUP BY shipping_country_code, payment_currency, order_month_yyyymm
),
carried AS (
    SELECT *, 0::DECIMAL(38, 6) AS credit_in FROM monthly WHERE step = 1
    UNION ALL
    SELECT monthly.*, greatest(carried.credit_in - carried.month_tax, 0)
    FROM carried
    JOIN monthly ON monthly.account = carried.account AND monthly.step = carried.step + 1
)
SELECT
    * EXCLUDE (account, step),
    greatest(month_tax - credit_in, 0) AS payable,
    greatest(credit_in - month_tax, 0) AS credit_out
FROM carried
