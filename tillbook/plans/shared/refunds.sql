-- uses: listed_refunds, transactions
SELECT
    listed_refunds.*,
    coalesce(payments, 0)::INT AS paying_transactions,
    coalesce(named_payments, 0) AS named_payments,
    coalesce(amount, 0) AS paid,
    list_sum(list_transform(
        json_extract(refund, '$.refund_line_items[*].total_tax_set.presentment_money.amount'), $read_number
    )) AS stated_tax,
    coalesce(stated_tax, 0) AS refund_tax
FROM listed_refunds
LEFT JOIN (
    SELECT text_id, refund_no, count(*) AS payments, count(transaction_id) AS named_payments, sum(amount) AS amount
    FROM transactions
    WHERE paying
    GROUP BY ALL
) USING (text_id, refund_no)
