SELECT
    date,
    date_trunc('minute', submitted) AS minute,
    component,
    version,
    duration - (duration % 5 + 5) % 5 AS bucket,
    count(*) AS count
FROM ${unified_component_rows}
WHERE run IS NOT NULL AND duration IS NOT NULL
GROUP BY ALL
