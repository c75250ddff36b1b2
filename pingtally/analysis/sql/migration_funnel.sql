WITH entries AS (
    SELECT *, min(submitted) FILTER (kind = 'legacy') OVER (PARTITION BY client_id) AS entry
    FROM ${stable_activity}
    QUALIFY submitted >= entry
), attempts AS (
    SELECT *, min(submitted) FILTER (kind = 'migration') OVER (PARTITION BY client_id) AS attempt
    FROM entries
), clients AS (
    SELECT
        entry,
        attempt,
        min(submitted) FILTER (kind = 'baseline' AND submitted >= attempt) AS launch,
        max(submitted) FILTER (kind = 'legacy') AS last_legacy,
        bool_or(kind = 'baseline') AS started
    FROM attempts
    GROUP BY client_id, entry, attempt
)
SELECT
    entry::DATE AS entry_date,
    count(*) AS entered,
    count(attempt) AS attempted,
    count(launch) AS launched,
    count(launch) FILTER (NOT last_legacy > launch) AS stayed,
    count(*) FILTER (attempt IS NULL AND started) AS unreported
FROM clients
GROUP BY ALL
