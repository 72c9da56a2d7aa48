-- uses: stored_orders, refunds
WITH stated AS (
    SELECT *, [
        entry
        FOR entry IN list_concat(
            json_extract(doc, [
                '$.subtotal_price_set.presentment_money.amount',
                '$.total_tax_set.presentment_money.amount',
                '$.tax_lines[0].rate'
            ]),
            json_extract(doc, '$.shipping_lines[*].price_set.presentment_money.amount'),
            json_extract(doc, '$.shipping_lines[*].discounted_price_set.presentment_money.amount'),
            json_extract(doc, '$.shipping_lines[*].discount_allocations[*].amount_set.presentment_money.amount'),
            json_extract(doc, '$.refunds[*].transactions[*].amount'),
            json_extract(doc, '$.refunds[*].refund_line_items[*].total_tax_set.presentment_money.amount')
        )
        IF json_type(entry) <> 'NULL'
    ] AS stated_numbers
    FROM stored_orders
)
SELECT
    row_id,
    NOT usable AS unusable,
    count(*) OVER (PARTITION BY order_id) > 1 AS repeated_order,
    usable AND order_at IS NULL AS no_order_time,
    usable AND payment_currency IS NULL AS no_currency,
    usable AND shipping_country_code IS NULL AS no_country,
    usable AND subtotal IS NULL AS no_subtotal,
    list_count(list_transform(stated_numbers, $read_number)) < len(stated_numbers) AS unreadable_number,
    json_type(doc, '$.refunds') <> 'ARRAY'
        OR json_type(doc, '$.tax_lines') <> 'ARRAY'
        OR json_type(doc, '$.shipping_lines') <> 'ARRAY' AS not_a_list,
    text_id IN (SELECT text_id FROM refunds WHERE refund_at IS NULL) AS undated_refund
FROM stated
