SELECT
    date,
    date_trunc('minute', submitted) AS minute,
    component,
    version,
    coalesce(label, failure_code::VARCHAR) AS failure_reason,
    count(*) AS count
FROM ${unified_component_rows}
LEFT JOIN reason_codes ON kind = 'failure' AND code = failure_code
WHERE run IS NOT NULL AND failure_code IS NOT NULL
GROUP BY ALL
