WITH uses AS (
    SELECT *, unnest(['failure', 'success']) AS kind, unnest([failure_code, success_code]) AS code
    FROM ${unified_component_rows}
)
SELECT
    kind,
    component,
    code,
    count(*) AS pings,
    count(DISTINCT client_id) AS clients,
    min(submitted) AS first_seen,
    max(submitted) AS last_seen,
    first(app_build ORDER BY submitted, document_id) AS first_build
FROM uses
ANTI JOIN reason_codes USING (kind, code)
WHERE code IS NOT NULL
GROUP BY ALL
