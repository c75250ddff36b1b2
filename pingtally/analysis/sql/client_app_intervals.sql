WITH instants AS (
    SELECT client_id, submitted, migrated, count(*) AS pings FROM ${stable_activity} GROUP BY ALL
), runs AS (
    -- The number of earlier instants on the other app stays the same throughout an interval.
    SELECT
        *,
        row_number() OVER (PARTITION BY client_id ORDER BY submitted, migrated)
            - row_number() OVER (PARTITION BY client_id, migrated ORDER BY submitted) AS run
    FROM instants
), intervals AS (
    SELECT client_id, migrated, min(submitted) AS valid_from, sum(pings)::BIGINT AS pings
    FROM runs
    GROUP BY client_id, migrated, run
)
SELECT
    client_id,
    row_number() OVER in_order AS interval_number,
    CASE WHEN migrated THEN 'migrated' ELSE 'legacy' END AS side,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    pings
FROM intervals
WINDOW in_order AS (PARTITION BY client_id ORDER BY valid_from, migrated)
