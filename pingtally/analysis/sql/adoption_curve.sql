WITH pings AS (
    SELECT
        client_id, date, migrated,
        min(date) FILTER (migrated) OVER (PARTITION BY client_id) AS moved
    FROM (SELECT DISTINCT client_id, date, migrated FROM ${stable_activity})
), days AS (
    SELECT unnest(range(DATE '2020-01-10', DATE '2020-02-09', INTERVAL 1 DAY))::DATE AS day
)
SELECT
    day AS date,
    count(DISTINCT client_id) FILTER (moved = day) AS newly_migrated,
    count(DISTINCT client_id) FILTER (moved <= day) AS migrated_total,
    count(DISTINCT client_id) FILTER (day - pings.date < 7 AND (moved > day OR moved IS NULL))
        AS waiting,
    migrated_total / nullif(migrated_total + waiting, 0) AS migrated_share
FROM days
LEFT JOIN pings ON pings.date <= day
GROUP BY day
