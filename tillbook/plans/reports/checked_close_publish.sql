-- uses: corrected_bookings, defects, headers
SELECT
    order_month_yyyymm,
    if(shipping_country_code = 'CH', 'CH', $market_label) AS market,
    CASE
        WHEN tags ILIKE '%rever%' THEN 'rever'
        WHEN tags ILIKE '%ownbrand%' THEN 'ownbrand'
        WHEN tags ILIKE '%mirakl%' THEN 'mirakl'
        WHEN tags ILIKE '%b2b%' THEN 'b2b'
        ELSE 'other'
    END AS channel,
    corrected_bookings.payment_currency,
    count(*) AS report_rows,
    sum(shown_gross) AS gross,
    sum(shown_tax) AS tax,
    sum(shown_net) AS net
FROM corrected_bookings
JOIN current_orders USING (order_id)
JOIN headers USING (text_id)
JOIN defects USING (row_id)
WHERE order_month_yyyymm BETWEEN '202501' AND '202509'
    AND is_choose_tag = 0
    AND (no_order_time OR unreadable_number OR not_a_list OR undated_refund) IS NOT TRUE
GROUP BY ALL
