WITH served AS (
    SELECT 'attempts_by_minute' AS report, NULL AS component, date FROM ${attempts_by_minute}
    UNION ALL SELECT 'attempts_by_minute_build', NULL, date FROM ${attempts_by_minute_build}
    UNION ALL SELECT 'component_failure_counts', NULL, date FROM ${component_failure_counts}
    UNION ALL SELECT 'hourly_client_totals', NULL, date FROM ${hourly_client_totals}
    UNION ALL SELECT 'total_duration_histogram', NULL, date FROM ${total_duration_histogram}
    UNION ALL SELECT 'component_attempts', component, date FROM ${component_attempts}
    UNION ALL SELECT 'component_failure_reasons', component, date FROM ${component_failure_reasons}
    UNION ALL SELECT 'component_success_reasons', component, date FROM ${component_success_reasons}
    UNION ALL
    SELECT 'component_duration_histogram', component, date FROM ${component_duration_histogram}
), result_sets AS (
    SELECT NULL AS component, unnest([
        'attempts_by_minute', 'attempts_by_minute_build', 'component_failure_counts',
        'hourly_client_totals', 'total_duration_histogram'
    ]) AS report
    UNION ALL
    SELECT component, unnest([
        'component_attempts', 'component_failure_reasons', 'component_success_reasons',
        'component_duration_histogram'
    ])
    FROM ${component_names}
), sides AS (
    SELECT report, component, unnest(['stable', 'live']) AS side FROM result_sets
    UNION ALL BY NAME
    SELECT *, CASE WHEN date = '2020-02-09' THEN 'live' ELSE 'stable' END AS side FROM served
)
SELECT
    report, component, side,
    count(date) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM sides
GROUP BY ALL
