WITH windowed AS (
    SELECT
        component,
        failed,
        time_bucket(INTERVAL 15 MINUTES, submitted) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM ${component_rows}
    WHERE side = 'live' AND attempted
)
SELECT
    window_start,
    component,
    count(*) AS attempts,
    count(*) FILTER (failed) AS failures,
    attempts >= 20 AND 4 * failures >= attempts AS alert
FROM windowed
GROUP BY window_start, component
