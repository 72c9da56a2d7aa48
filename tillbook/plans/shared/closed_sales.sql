-- uses: closed_rows
-- The closed report rows that the eight-month summaries count.
SELECT *, $market_label AS country_label
FROM closed_rows
WHERE order_month_yyyymm BETWEEN '202501' AND '202508' AND is_choose_tag = 0
