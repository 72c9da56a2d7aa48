-- uses: pooled_refunds
SELECT
    order_id,
    order_month,
    refund_groups,
    payments AS paying_transactions,
    plain_amount,
    reported_amount,
    plain_tax,
    reported_tax
FROM pooled_refunds
WHERE book = 'stored' AND (reported_amount <> plain_amount OR reported_tax <> plain_tax)
