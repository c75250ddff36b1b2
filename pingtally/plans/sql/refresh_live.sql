WITH pairs AS (
    SELECT
        app_build,
        date_trunc('minute', min(submitted)) AS minute,
        list_distinct(flatten(list(failed))) AS failed
    FROM ${migration_rows}
    WHERE side = 'live' AND date = '2020-02-09' AND submitted < '2020-02-09 23:45:00'
    GROUP BY client_id, app_build
)
SELECT
    minute::DATE AS date,
    minute,
    app_build,
    count(*) AS attempts,
    count(*) FILTER (len(failed) = 0) AS successes,
    count(*) FILTER (len(failed) BETWEEN 1 AND 10) AS partial_successes,
    count(*) FILTER (len(failed) = 11) AS failures
FROM pairs
GROUP BY ALL
