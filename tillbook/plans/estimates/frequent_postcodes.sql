-- uses: stored_orders
SELECT
    shipping_country_code,
    postcode_number,
    count(*) AS documents,
    (sum(count(*)) OVER ())::BIGINT AS total_documents
FROM stored_orders
WHERE shipping_country_code IS NOT NULL AND postcode_number >= 0
GROUP BY shipping_country_code, postcode_number
QUALIFY documents * 1000 >= total_documents
