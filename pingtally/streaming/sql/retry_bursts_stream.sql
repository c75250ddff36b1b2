WITH gaps AS (
    SELECT *, submitted - lag(submitted) OVER (PARTITION BY client_id ORDER BY submitted) AS gap
    FROM ${migration_rows}
    WHERE side = 'live' AND client_id IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY client_id ORDER BY submitted)
            AS burst
    FROM gaps
)
SELECT
    client_id,
    min(submitted) AS burst_start,
    max(submitted) AS burst_end,
    count(*) AS pings,
    count(*) FILTER (len(failed) > 0) AS failed_pings
FROM numbered
GROUP BY client_id, burst
