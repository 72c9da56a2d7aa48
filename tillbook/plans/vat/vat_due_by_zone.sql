-- uses: current_orders, rated_texts
SELECT *, gross::DOUBLE * standard_rate::DOUBLE / nullif(1 + standard_rate, 0)::DOUBLE AS due_tax
FROM (
    SELECT
        order_month,
        shipping_country_code,
        zip_ini,
        zip_fin,
        payment_currency,
        standard_rate,
        count(*) AS orders,
        sum(gross) AS gross,
        coalesce(sum(tax), 0) AS charged_tax
    FROM current_orders
    JOIN rated_texts USING (text_id)
    WHERE order_month IS NOT NULL AND gross IS NOT NULL
    GROUP BY ALL
)
