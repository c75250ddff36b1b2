WITH hours AS (
    SELECT
        component,
        date_trunc('hour', submitted) AS hour,
        count(*) AS attempts,
        count(*) FILTER (failed) AS failures
    FROM ${unified_component_rows}
    WHERE attempted
    GROUP BY ALL
), rated AS (
    SELECT *, (
        SELECT (coalesce(sum(past.failures), 0) + 1) / (coalesce(sum(past.attempts), 0) + 2)
        FROM hours AS past
        WHERE past.component = hours.component
            AND past.hour < hours.hour
            AND past.hour >= hours.hour - INTERVAL 24 HOURS
    ) AS p
    FROM hours
)
SELECT
    * EXCLUDE (p),
    attempts * p AS expected_failures,
    failures >= 5 AND failures > attempts * p + 4 * sqrt(attempts * p * (1 - p)) AS spike
FROM rated
