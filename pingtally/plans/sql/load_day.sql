SELECT date, (total_duration // 50 * 50)::BIGINT AS bucket, count(*) AS count
FROM ${clients_per_day}
WHERE date IN ('2020-02-07', '2020-02-08') AND total_duration > 0
GROUP BY ALL
