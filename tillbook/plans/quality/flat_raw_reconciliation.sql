-- uses: current_orders
SELECT DISTINCT order_id, finding, flat_rows, order_month AS document_month
FROM (
    SELECT order_id, coalesce(flat_rows, 0) AS flat_rows, order_month, unnest([
        if(flat.order_id IS NULL, 'only_document', NULL),
        if(text_id IS NULL, 'only_flat', NULL),
        if(flat_rows > 1, 'repeated_flat', NULL)
    ] || if(flat.order_id IS NULL OR text_id IS NULL, [], [
        if(mes_yyyymm IS DISTINCT FROM order_month, 'month', NULL),
        if(currency IS DISTINCT FROM payment_currency, 'currency', NULL),
        if(subtotal_price IS DISTINCT FROM subtotal, 'subtotal', NULL),
        if(total_tax IS DISTINCT FROM tax, 'tax', NULL)
    ])) AS finding
    FROM current_orders
    FULL JOIN (SELECT *, count(*) OVER (PARTITION BY order_id) AS flat_rows FROM flat_orders) AS flat USING (order_id)
)
WHERE finding IS NOT NULL
