WITH observations AS (
    SELECT
        date_trunc('minute', submitted) AS minute,
        component,
        version,
        unnest(['failure_reason', 'success_reason', 'duration_bucket']) AS measure,
        unnest([failure_code, success_code, duration - (duration % 5 + 5) % 5]) AS number
    FROM ${component_rows}
    WHERE side = 'live'
)
SELECT
    minute, component, version, measure, coalesce(label, number::VARCHAR) AS value,
    count(*) AS count
FROM observations
LEFT JOIN reason_codes ON measure = kind || '_reason' AND code = number
WHERE number IS NOT NULL
GROUP BY ALL
