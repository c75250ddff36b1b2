WITH attempts AS (
    SELECT
        component, failed, submitted,
        lag(failed, 1, false) OVER in_order AS was_failing,
        min(submitted) FILTER (NOT failed)
            OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS passed_at
    FROM ${component_rows}
    WHERE side = 'stable' AND first_copy AND client_id IS NOT NULL AND attempted
    WINDOW in_order AS (PARTITION BY client_id, component ORDER BY submitted, document_id)
)
SELECT
    component,
    count(*) AS spells,
    count(*) FILTER (passed_at <= submitted + INTERVAL 1 HOUR) AS over_within_1h,
    count(*) FILTER (passed_at <= submitted + INTERVAL 24 HOUR) AS over_within_1d,
    count(*) FILTER (passed_at <= submitted + INTERVAL 168 HOUR) AS over_within_7d,
    count(*) FILTER (passed_at IS NULL) AS still_open
FROM attempts
WHERE failed AND NOT was_failing
GROUP BY component
