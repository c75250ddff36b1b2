SELECT
    date,
    minute,
    count(*) AS attempts,
    count(*) FILTER (len(failed) = 0) AS successes,
    count(*) FILTER (len(failed) BETWEEN 1 AND 10) AS partial_successes,
    count(*) FILTER (len(failed) = 11) AS failures
FROM ${clients_per_day}
WHERE date BETWEEN '2020-01-10' AND '2020-02-07'
GROUP BY ALL
