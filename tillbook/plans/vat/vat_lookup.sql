-- uses: stored_orders, rated_texts
SELECT order_id, shipping_country_code, shipping_zip, postcode_number, zip_ini, zip_fin, standard_rate
FROM stored_orders
LEFT JOIN rated_texts USING (text_id)
