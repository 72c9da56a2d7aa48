-- uses: texts, shipping_lines
SELECT
    text_id,
    raw_json,
    doc,
    doc IS NOT NULL AS usable,
    list_transform([doc ->> 'created_at'], $read_time)[1] AS order_at,
    strftime(order_at, '%Y%m') AS order_month,
    doc ->> '$.shipping_address.country_code' AS shipping_country_code,
    doc ->> '$.shipping_address.zip' AS shipping_zip,
    regexp_replace(coalesce(shipping_zip, ''), '[^0-9]', '', 'g') AS zip_digits,
    CASE WHEN zip_digits = '' THEN -1 WHEN length(zip_digits) <= 18 THEN zip_digits::BIGINT END AS postcode_number,
    coalesce(doc ->> 'presentment_currency', doc ->> 'currency') AS payment_currency,
    list_transform(json_extract(doc, [
        '$.subtotal_price_set.presentment_money.amount',
        '$.total_tax_set.presentment_money.amount',
        '$.tax_lines[0].rate'
    ]), $read_number) AS numbers,
    numbers[1] AS subtotal,
    numbers[2] AS tax,
    coalesce(numbers[3], 0) AS tax_rate,
    coalesce(charges, 0) AS shipping,
    subtotal + shipping + if(shipping_country_code = 'US', coalesce(tax, 0), 0) AS gross,
    gross - coalesce(tax, 0) AS net,
    len(json_extract(doc, '$.refunds[*]'))::INT AS refund_count
FROM texts
LEFT JOIN (SELECT text_id, sum(charge) AS charges FROM shipping_lines GROUP BY text_id) USING (text_id)
