SELECT
    date,
    hour,
    count(DISTINCT client_id) FILTER (migrated) AS migrated_client_count,
    count(DISTINCT client_id) FILTER (NOT migrated) AS unmigrated_client_count,
    migrated_client_count + unmigrated_client_count AS client_count
FROM ${activity_rows}
WHERE side = 'live'
GROUP BY date, hour
