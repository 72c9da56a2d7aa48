lambda stated: CASE
    WHEN json_type(stated) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(stated ->> '$', '-?[0-9]+(\.[0-9]+)?')
    THEN TRY_CAST(stated ->> '$' AS DECIMAL(18, 6))::DECIMAL(38, 6)
END
