-- uses: standard_report
SELECT * FROM standard_report WHERE order_month_yyyymm = '202509'
