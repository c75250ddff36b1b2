SELECT
    date,
    hour,
    side,
    count(DISTINCT client_id) FILTER (migrated) AS migrated_client_count,
    count(DISTINCT client_id) FILTER (NOT migrated) AS unmigrated_client_count,
    migrated_client_count + unmigrated_client_count AS client_count
FROM ${activity_rows}
WHERE date BETWEEN '2020-01-10' AND '2020-02-09' AND (side = 'stable') = (date <= '2020-02-07')
GROUP BY date, hour, side
