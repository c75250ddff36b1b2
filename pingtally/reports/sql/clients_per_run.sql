-- Each client once in each run of a deployment.
SELECT
    date_trunc('minute', min(submitted)) AS minute,
    list_distinct(flatten(list(failed))) AS failed,
    sum(list_sum(durations)) AS total_duration
FROM ${unified_rows}
WHERE run IS NOT NULL
GROUP BY run, client_id
