-- uses: books, refunds
SELECT
    book,
    order_id,
    order_month,
    count(DISTINCT (refund_id, refund_at)) AS refund_groups,
    sum(paying_transactions)::BIGINT AS payments,
    sum(named_payments) > 0 AS has_named_payment,
    max(refund_at) FILTER (paying_transactions > 0) AS last_paid_at,
    sum(paid) AS plain_amount,
    sum(refund_tax) AS plain_tax,
    plain_amount * refund_groups AS reported_amount,
    plain_tax * greatest(payments, 1) AS reported_tax
FROM books
JOIN refunds USING (text_id)
WHERE refund_month = order_month
GROUP BY book, order_id, order_month
