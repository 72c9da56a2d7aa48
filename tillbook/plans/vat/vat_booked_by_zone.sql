-- uses: current_orders, corrected_bookings, rated_texts
SELECT *, gross::DOUBLE * standard_rate::DOUBLE / nullif(1 + standard_rate, 0)::DOUBLE AS due_tax
FROM (
    SELECT
        order_month_yyyymm,
        shipping_country_code,
        zip_ini,
        zip_fin,
        corrected_bookings.payment_currency,
        standard_rate,
        count(*) FILTER (row_kind = 'order') AS order_rows,
        count(*) FILTER (row_kind = 'refund') AS refund_rows,
        sum(shown_gross) AS gross,
        sum(shown_tax) AS tax,
        sum(shown_net) AS net
    FROM corrected_bookings
    JOIN current_orders USING (order_id)
    LEFT JOIN rated_texts USING (text_id)
    GROUP BY ALL
)
