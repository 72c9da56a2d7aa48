-- uses: stored_orders, transactions
SELECT
    refund_month,
    transaction_currency,
    kind,
    status,
    CASE
        WHEN refund_month IS NULL OR order_month IS NULL THEN 'no_month'
        WHEN NOT paying THEN 'other_currency'
        WHEN kind = 'refund' AND status = 'success' THEN 'counted'
        ELSE 'counted_unsettled'
    END AS treatment,
    count(*) AS transactions,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(amount), 0) AS amount
FROM stored_orders
JOIN transactions USING (text_id)
GROUP BY ALL
