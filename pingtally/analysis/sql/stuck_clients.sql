WITH unresolved AS (
    SELECT *
    FROM ${attempt_sequences}
    QUALIFY number
        > coalesce(max(number) FILTER (NOT failed) OVER (PARTITION BY client_id, component), 0)
)
SELECT
    client_id,
    component,
    count(*) AS streak,
    min(submitted) AS failing_since,
    max(submitted) AS last_attempt,
    last(coalesce(label, failure_code::VARCHAR) ORDER BY number) AS last_reason
FROM unresolved
LEFT JOIN reason_codes ON kind = 'failure' AND code = failure_code
GROUP BY client_id, component
HAVING streak >= 3
