WITH clients AS (
    SELECT client_id, component, min(submitted) AS migrated_at, bool_or(failed) AS failed
    FROM ${component_rows}
    WHERE side = 'stable' AND client_id IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT *, EXISTS (
        FROM ${legacy_rows} AS legacy
        WHERE side = 'stable' AND legacy.client_id = clients.client_id AND submitted > migrated_at
    ) AS fell_back
    FROM clients
)
SELECT
    component,
    count(*) FILTER (failed) AS failed_clients,
    count(*) FILTER (failed AND fell_back) AS fell_back,
    avg(fell_back::INT) FILTER (failed) AS fallback_rate,
    avg(fell_back::INT) FILTER (NOT failed) AS rate_of_others
FROM ${component_names} LEFT JOIN followed USING (component)
GROUP BY component
