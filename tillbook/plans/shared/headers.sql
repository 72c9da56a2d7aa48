-- uses: parsed
SELECT
    text_id,
    doc ->> 'name' AS order_name,
    strftime(order_at, '%d/%m/%Y') AS order_date,
    if(shipping_country_code = 'US', doc ->> '$.shipping_address.province_code', NULL) AS shipping_state_code,
    doc ->> 'tags' AS tags,
    if(tags ILIKE '%rever%', 1, 0) AS is_rever_tag,
    if(tags ILIKE '%ownbrand%', 1, 0) AS is_ownbrand_tag,
    if(tags ILIKE '%mirakl%', 1, 0) AS is_mirakl_tag,
    if(tags ILIKE '%choose%', 1, 0) AS is_choose_tag,
    nullif(json_extract(doc, '$.payment_gateway_names')::VARCHAR, 'null') AS payment_gateway_names,
    array_to_string(
        regexp_split_to_array(coalesce(doc ->> 'note', doc ->> '$.order.note'), '[\r\n]+'), '\n'
    ) AS order_note
FROM parsed
