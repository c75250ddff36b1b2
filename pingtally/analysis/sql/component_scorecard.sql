WITH tries AS (
    SELECT
        * EXCLUDE (version),
        coalesce(version, '1') AS at_version,
        count(failure_code) OVER (PARTITION BY component, at_version, failure_code) AS code_uses
    FROM ${unified_component_rows}
    WHERE attempted
)
SELECT
    component,
    at_version AS version,
    count(*) AS attempts,
    count(DISTINCT client_id) AS clients,
    count(*) FILTER (failed) AS failures,
    failures / attempts AS failure_rate,
    first(coalesce(label, failure_code::VARCHAR) ORDER BY code_uses DESC, failure_code)
        AS top_failure_reason,
    avg(duration) FILTER (duration >= 0) AS mean_duration
FROM tries
LEFT JOIN reason_codes ON kind = 'failure' AND code = failure_code
GROUP BY component, at_version
