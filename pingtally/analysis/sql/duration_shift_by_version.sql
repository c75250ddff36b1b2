WITH histogram AS (
    SELECT
        component,
        try_cast(version AS INT) AS number,
        duration - (duration % 5 + 5) % 5 AS bucket,
        count(*) AS n
    FROM ${unified_component_rows}
    WHERE duration IS NOT NULL AND regexp_full_match(version, '[0-9]{1,9}')
    GROUP BY ALL
), pairs AS (
    SELECT
        component,
        number AS version,
        lag(number) OVER by_version AS previous_version,
        sum(n)::BIGINT AS pings,
        (lag(sum(n)) OVER by_version)::BIGINT AS previous_pings
    FROM histogram
    GROUP BY component, number
    WINDOW by_version AS (PARTITION BY component ORDER BY number)
), cumulative AS (
    SELECT
        pairs.*,
        bucket,
        sum(n * (number = version)::INT) OVER so_far / pings AS new_share,
        sum(n * (number <> version)::INT) OVER so_far / previous_pings AS old_share
    FROM pairs
    JOIN histogram USING (component)
    WHERE previous_version IS NOT NULL AND number IN (version, previous_version)
    WINDOW so_far AS (PARTITION BY component, version ORDER BY bucket)
)
SELECT
    component, version, previous_version, pings, previous_pings,
    max(abs(new_share - old_share)) AS distance,
    min(bucket) FILTER (new_share >= 0.5) AS median_bucket,
    min(bucket) FILTER (old_share >= 0.5) AS previous_median_bucket
FROM cumulative
GROUP BY ALL
