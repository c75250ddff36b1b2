WITH sightings AS (
    SELECT client_id, submitted, last(app_version ORDER BY document_id) AS app_version
    FROM ${legacy_rows}
    WHERE side = 'stable'
    GROUP BY ALL
), matches AS (
    SELECT
        runs.client_id,
        failed,
        coalesce(runs.submitted - sightings.submitted <= INTERVAL 168 HOURS, false) AS matched,
        CASE WHEN matched THEN app_version END AS legacy_version
    FROM (SELECT * FROM ${migration_rows} WHERE side = 'stable') AS runs
    ASOF LEFT JOIN sightings
        ON runs.client_id = sightings.client_id AND runs.submitted >= sightings.submitted
)
SELECT
    matched,
    legacy_version,
    count(*) AS pings,
    count(DISTINCT client_id) AS clients,
    count(*) FILTER (len(failed) > 0) AS failed_pings,
    failed_pings / pings AS failure_rate
FROM matches
GROUP BY matched, legacy_version
