-- uses: stored_orders, refunds
SELECT
    order_id,
    kind,
    written_at,
    strftime(written_at, '%Y%m') AS written_month,
    strftime(timezone('UTC', TRY_CAST(written AS TIMESTAMPTZ)), '%Y%m') AS utc_month,
    payment_currency,
    amount
FROM (
    SELECT
        order_id,
        'order' AS kind,
        doc ->> 'created_at' AS written,
        order_at AS written_at,
        payment_currency,
        gross AS amount
    FROM stored_orders
    UNION ALL
    SELECT order_id, 'refund', refund ->> 'created_at', refund_at, payment_currency, paid
    FROM stored_orders
    JOIN refunds USING (text_id)
)
WHERE regexp_matches(written, '[+-]\d\d:\d\d$') AND written_month <> utc_month
