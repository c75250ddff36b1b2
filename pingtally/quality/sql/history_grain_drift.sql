WITH days AS (
    SELECT
        date,
        len(failed) = 0 AS fine_that_day,
        date = min(date) OVER (PARTITION BY client_id) AS is_first,
        max(len(failed)) OVER (PARTITION BY client_id) = 0 AS always_fine
    FROM ${clients_per_day}
    WHERE date BETWEEN '2020-01-10' AND '2020-02-08'
)
SELECT
    date,
    count(*) AS daily_attempts,
    count(*) FILTER (fine_that_day) AS daily_successes,
    count(*) FILTER (is_first) AS range_attempts,
    count(*) FILTER (is_first AND always_fine) AS range_successes,
    count(*) FILTER (NOT is_first) AS overcount
FROM days
GROUP BY date
