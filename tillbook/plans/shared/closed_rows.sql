SELECT
    *,
    shipping_presentment_original IS NOT NULL AS is_order,
    shown_gross_presentment::DECIMAL(38, 6) AS shown_gross,
    shown_tax_presentment::DECIMAL(38, 6) AS shown_tax,
    shown_net_presentment::DECIMAL(38, 6) AS shown_net
FROM closed_reports
