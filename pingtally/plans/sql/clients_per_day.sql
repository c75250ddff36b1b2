-- Each client once on each date of the stable table.
SELECT
    client_id,
    date,
    date_trunc('minute', min(submitted)) AS minute,
    list_distinct(flatten(list(failed))) AS failed,
    sum(list_sum(durations)) AS total_duration
FROM ${migration_rows}
WHERE side = 'stable'
GROUP BY client_id, date
