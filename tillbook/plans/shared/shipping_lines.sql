-- uses: texts
SELECT *, coalesce(discounted_price, list_price - allocated) AS charge
FROM (
    SELECT
        text_id,
        line ->> 'title' AS title,
        list_transform([json_extract(line, '$.price_set.presentment_money.amount')], $read_number)[1] AS list_price,
        list_transform(
            [json_extract(line, '$.discounted_price_set.presentment_money.amount')], $read_number
        )[1] AS discounted_price,
        coalesce(list_sum(list_transform(
            json_extract(line, '$.discount_allocations[*].amount_set.presentment_money.amount'), $read_number
        )), 0) AS allocated
    FROM (SELECT text_id, unnest(json_extract(doc, '$.shipping_lines[*]')) AS line FROM texts)
)
