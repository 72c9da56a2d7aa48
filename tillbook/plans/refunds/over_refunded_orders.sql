-- uses: current_orders, refunds
SELECT
    order_id,
    order_month,
    payment_currency,
    gross,
    tax,
    count(*)::INT AS refunds,
    sum(paid) AS total_paid,
    sum(refund_tax) AS total_refund_tax,
    if(total_paid < gross, 0, total_paid - gross) AS excess_amount,
    if(total_refund_tax < tax, 0, total_refund_tax - tax) AS excess_tax
FROM current_orders
JOIN refunds USING (text_id)
GROUP BY order_id, order_month, payment_currency, gross, tax
HAVING excess_amount > 0 OR excess_tax > 0
