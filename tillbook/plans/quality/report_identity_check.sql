-- uses: closed_rows
SELECT order_month_yyyymm, payment_currency, check_name, count(*) AS failed_rows, sum(difference) AS difference
FROM (
    SELECT *, 'net_not_gross_less_tax' AS check_name, shown_net - (shown_gross - shown_tax) AS difference
    FROM closed_rows
    WHERE difference <> 0
    UNION ALL
    SELECT *, 'unpriced_order', 0
    FROM closed_rows
    WHERE is_order AND gross_presentment_original IS NULL
    UNION ALL
    SELECT
        *,
        'refund_above_gross',
        gross_presentment_original::DECIMAL(38, 6) + same_month_refund_amount_presentment AS difference
    FROM closed_rows
    WHERE is_order AND difference < 0
    UNION ALL
    SELECT *, 'positive_refund', shown_gross
    FROM closed_rows
    WHERE NOT is_order AND shown_gross > 0
)
GROUP BY ALL
