-- uses: closed_rows
WITH listed AS (
    SELECT *, coalesce(list_distinct([
        entry ->> '$'
        FOR entry IN json_extract(TRY_CAST(payment_gateway_names AS JSON), '$[*]')
        IF json_type(entry) = 'VARCHAR'
    ]), []) AS gateways
    FROM closed_rows
)
SELECT
    order_month_yyyymm,
    payment_currency,
    gateway,
    count(*) FILTER (len(gateways) <= 1) AS sole_rows,
    sum(if(len(gateways) <= 1, shown_gross, 0)) AS sole_gross,
    count(*) FILTER (len(gateways) > 1) AS shared_rows,
    sum(if(len(gateways) > 1, shown_gross, 0)) AS shared_gross
FROM (SELECT *, unnest(if(gateways = [], [NULL], gateways)) AS gateway FROM listed)
GROUP BY ALL
