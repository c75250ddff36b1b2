SELECT minute::DATE AS date, (total_duration // 50 * 50)::BIGINT AS bucket, count(*) AS count
FROM ${clients_per_run}
WHERE total_duration > 0
GROUP BY ALL
