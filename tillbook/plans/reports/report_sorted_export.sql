SELECT
    order_month_yyyymm,
    row_number() OVER (
        PARTITION BY order_month_yyyymm ORDER BY order_date, same_month_refund_date NULLS FIRST, order_id
    ) AS line_number,
    order_date,
    same_month_refund_date,
    order_id
FROM closed_reports
