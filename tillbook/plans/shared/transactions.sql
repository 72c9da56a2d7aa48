-- uses: parsed, listed_refunds
SELECT
    text_id,
    refund_no,
    refund_id,
    refund_at,
    refund_month,
    transaction_no,
    entry ->> 'id' AS transaction_id,
    entry ->> 'kind' AS kind,
    entry ->> 'status' AS status,
    entry ->> 'currency' AS transaction_currency,
    list_transform([json_extract(entry, '$.amount')], $read_number)[1] AS amount,
    coalesce(transaction_currency = payment_currency, false) AS paying
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS transaction_no
    FROM (SELECT *, json_extract(refund, '$.transactions[*]') AS entries FROM listed_refunds)
)
JOIN parsed USING (text_id)
