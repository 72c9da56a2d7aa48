-- uses: feed_events, rated_texts
SELECT
    event_id,
    order_id,
    updated_at,
    shipping_country_code,
    postcode_number,
    tax_rate AS charged_rate,
    standard_rate AS table_rate
FROM feed_events
JOIN rated_texts USING (text_id)
WHERE tax_rate <> standard_rate
