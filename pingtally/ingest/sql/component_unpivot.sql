SELECT
    date,
    document_id,
    submitted AS submission_timestamp,
    client_id,
    component,
    flag AS any_failures,
    failure_code AS failure_reason,
    success_code AS success_reason,
    duration,
    version
FROM ${unified_component_rows}
WHERE flag IS NOT NULL
    OR version IS NOT NULL
    OR coalesce(failure_code, success_code, duration) IS NOT NULL
