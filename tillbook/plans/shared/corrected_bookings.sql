-- uses: current_orders, refunds
-- The corrected report's rows of all months.
WITH counted AS (
    SELECT *
    FROM refunds
    QUALIFY refund_id IS NULL OR refund_no = min(refund_no) OVER (PARTITION BY text_id, refund_id)
)
SELECT * EXCLUDE (tax_left), if(shown_gross = 0, 0, tax_left) AS shown_tax
FROM (
    SELECT
        order_id,
        payment_currency,
        'order' AS row_kind,
        order_month AS order_month_yyyymm,
        gross - coalesce(sum(paid), 0) AS gross_left,
        greatest(tax - coalesce(sum(refund_tax), 0), 0) AS tax_left,
        greatest(gross_left, 0) AS shown_gross,
        greatest(gross_left - tax_left, 0) AS shown_net
    FROM current_orders
    LEFT JOIN counted ON counted.text_id = current_orders.text_id AND refund_month = order_month
    WHERE order_month IS NOT NULL
    GROUP BY order_id, payment_currency, order_month, gross, tax
    UNION ALL BY NAME
    SELECT
        order_id,
        payment_currency,
        'refund' AS row_kind,
        refund_month AS order_month_yyyymm,
        refund_id,
        -refund_tax AS tax_left,
        -paid AS shown_gross,
        refund_tax - paid AS shown_net
    FROM current_orders
    JOIN counted USING (text_id)
    WHERE refund_month <> order_month
)
