WITH builds AS (
    SELECT
        component, try_cast(app_build AS BIGINT) AS build,
        count(*) AS n, count(*) FILTER (failed) AS f
    FROM ${unified_component_rows}
    WHERE attempted AND regexp_full_match(app_build, '[0-9]{1,18}')
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(build) OVER by_build AS previous_build, lag(n) OVER by_build AS n0,
        lag(f) OVER by_build AS f0
    FROM builds
    WINDOW by_build AS (PARTITION BY component ORDER BY build)
)
SELECT
    component,
    build,
    n AS attempts,
    f AS failures,
    previous_build,
    CASE WHEN p > 0 AND p < 1 THEN (f / n - f0 / n0) / sqrt(p * (1 - p) * (1 / n + 1 / n0)) END
        AS z_score,
    coalesce(z_score > 3, false) AS regressed
FROM (SELECT *, (f + f0) / (n + n0) AS p FROM pairs)
