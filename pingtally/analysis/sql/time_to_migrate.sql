WITH clients AS (
    SELECT
        min(submitted) FILTER (NOT migrated) AS entered,
        max(submitted) FILTER (NOT migrated) AS last_seen,
        min(submitted) FILTER (migrated) AS moved
    FROM ${stable_activity}
    GROUP BY client_id
), exits AS (
    SELECT
        (coalesce(moved, last_seen)::DATE - entered::DATE)::INT AS days,
        count(moved) AS migrated,
        count(*) - count(moved) AS censored
    FROM clients
    WHERE entered IS NOT NULL AND (moved IS NULL OR moved >= entered)
    GROUP BY ALL
), risks AS (
    SELECT
        days, (sum(migrated + censored) OVER (ORDER BY days DESC))::BIGINT AS at_risk,
        migrated, censored
    FROM exits
)
SELECT *, product(1 - migrated / at_risk) OVER (ORDER BY days) AS still_legacy FROM risks
