-- uses: books, refunds, pooled_refunds, headers
-- The standard report's rows of all months, for each set of documents.
SELECT * EXCLUDE (tax_left), if(shown_gross = 0, 0, tax_left) AS shown_tax
FROM (
    SELECT
        books.*,
        'order' AS row_kind,
        order_month AS order_month_yyyymm,
        gross - coalesce(reported_amount, 0) AS gross_left,
        greatest(tax - coalesce(reported_tax, 0), 0) AS tax_left,
        greatest(gross_left, 0) AS shown_gross,
        greatest(gross_left - tax_left, 0) AS shown_net,
        if(has_named_payment, last_paid_at, NULL) AS refund_at,
        if(has_named_payment, -reported_amount, NULL) AS shown_refund
    FROM books
    LEFT JOIN pooled_refunds USING (book, order_id, order_month)
    UNION ALL BY NAME
    SELECT
        books.*,
        'refund' AS row_kind,
        refund_month AS order_month_yyyymm,
        -refund_tax AS tax_left,
        -paid AS shown_gross,
        refund_tax - paid AS shown_net,
        refund_at
    FROM books
    JOIN refunds USING (text_id)
    WHERE refund_month <> order_month
)
JOIN headers USING (text_id)
