-- uses: bookings, corrected_bookings
SELECT
    order_month_yyyymm,
    payment_currency,
    step,
    sum(weight)::BIGINT AS report_rows,
    sum(weight * shown_gross) AS gross,
    sum(weight * shown_tax) AS tax,
    sum(weight * shown_net) AS net
FROM (FROM bookings UNION ALL BY NAME SELECT 'corrected' AS book, * FROM corrected_bookings)
JOIN (
    VALUES
        ('standard', 'stored', 1),
        ('repeated_documents', 'before_feed', 1),
        ('repeated_documents', 'stored', -1),
        ('multiplied_refunds', 'corrected', 1),
        ('multiplied_refunds', 'before_feed', -1),
        ('corrected', 'corrected', 1)
) AS steps (step, book, weight) USING (book)
GROUP BY ALL
