WITH heavy AS (
    SELECT client_id AS heavy_id
    FROM ${unified_rows}
    WHERE client_id IS NOT NULL
    GROUP BY client_id
    QUALIFY count(*) * 400 >= sum(count(*)) OVER ()
)
SELECT
    date,
    component,
    count(*) AS attempts,
    count(heavy_id) AS heavy_attempts,
    avg(failed::INT) AS failure_rate,
    avg(failed::INT) FILTER (heavy_id IS NULL) AS rate_without_heavy
FROM ${unified_component_rows} LEFT JOIN heavy ON client_id = heavy_id
WHERE attempted
GROUP BY ALL
