WITH sorted AS (
    SELECT component, version, failed, count(*) AS pings, list(duration ORDER BY duration) AS times
    FROM ${unified_component_rows}
    WHERE duration IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (times),
    times[1] AS shortest,
    times[(50 * pings + 99) // 100] AS p50,
    times[(90 * pings + 99) // 100] AS p90,
    times[(99 * pings + 99) // 100] AS p99,
    times[pings] AS longest
FROM sorted
