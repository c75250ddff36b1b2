SELECT
    date,
    date_trunc('minute', submitted) AS minute,
    component,
    version,
    coalesce(label, success_code::VARCHAR) AS success_reason,
    count(*) AS count
FROM ${unified_component_rows}
LEFT JOIN reason_codes ON kind = 'success' AND code = success_code
WHERE run IS NOT NULL AND success_code IS NOT NULL
GROUP BY ALL
