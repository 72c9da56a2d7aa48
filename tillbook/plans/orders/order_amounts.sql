-- uses: stored_orders
SELECT order_id, order_month, payment_currency, subtotal, shipping, tax, gross, net
FROM stored_orders
