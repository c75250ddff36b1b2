WITH attempts AS (
    SELECT
        component, app_build, failed,
        lag(failed) OVER in_order AS was_failing,
        app_build IS DISTINCT FROM lag(app_build) OVER in_order AS upgraded
    FROM ${component_rows}
    WHERE side = 'stable' AND first_copy AND client_id IS NOT NULL AND attempted
    WINDOW in_order AS (PARTITION BY client_id, component ORDER BY submitted, document_id)
)
SELECT
    component,
    app_build,
    upgraded,
    count(*) AS retries,
    count(*) FILTER (NOT failed) AS recoveries,
    recoveries / retries AS recovery_rate
FROM attempts
WHERE was_failing
GROUP BY component, app_build, upgraded
