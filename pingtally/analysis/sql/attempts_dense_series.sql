WITH clients AS (
    SELECT date_trunc('minute', min(submitted)) AS minute, max(len(failed)) = 0 AS succeeded
    FROM ${unified_rows}
    WHERE date >= '2020-01-10'
    GROUP BY client_id
), series AS (
    SELECT minute, count(succeeded) AS attempts, count(*) FILTER (succeeded) AS successes
    FROM range(TIMESTAMP '2020-01-10', TIMESTAMP '2020-02-10', INTERVAL 1 MINUTE) AS minutes(minute)
    LEFT JOIN clients USING (minute)
    GROUP BY minute
)
SELECT
    *,
    (sum(attempts) OVER (ORDER BY minute))::BIGINT AS cumulative_attempts,
    sum(successes) OVER last_hour / nullif(sum(attempts) OVER last_hour, 0) AS success_rate_60m
FROM series
WINDOW last_hour AS (ORDER BY minute ROWS 59 PRECEDING)
