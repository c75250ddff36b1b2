SELECT
    hour,
    count(DISTINCT client_id) - count(DISTINCT client_id) FILTER (NOT migrated) AS only_migrated,
    count(DISTINCT client_id) - count(DISTINCT client_id) FILTER (migrated) AS only_legacy,
    count(DISTINCT client_id) - only_migrated - only_legacy AS on_both,
    count(DISTINCT client_id) AS distinct_clients
FROM ${stable_activity}
GROUP BY hour
