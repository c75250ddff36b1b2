WITH visits AS (
    SELECT DISTINCT
        client_id,
        date AS seen,
        unnest([CASE WHEN migrated THEN 'migrated' ELSE 'legacy' END, 'either']) AS app
    FROM ${stable_activity}
), calendar AS (
    SELECT day::DATE AS date, unnest(['migrated', 'legacy', 'either']) AS side
    FROM generate_series(DATE '2020-01-10', DATE '2020-02-08', INTERVAL 1 DAY) AS days(day)
)
SELECT
    date,
    side,
    count(DISTINCT client_id) FILTER (seen = date) AS clients_1d,
    count(DISTINCT client_id) FILTER (seen > date - 7) AS clients_7d,
    count(DISTINCT client_id) AS clients_28d
FROM calendar LEFT JOIN visits ON app = side AND seen BETWEEN date - 27 AND date
GROUP BY ALL
