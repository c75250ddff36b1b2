WITH hours AS (
    SELECT ping_kind, date_trunc('hour', submitted) AS hour, count(*) AS pings
    FROM ${received_envelopes}
    GROUP BY ALL
)
SELECT
    earlier.ping_kind,
    earlier.hour + INTERVAL 1 HOUR AS silent_from,
    coalesce(later.hour, (SELECT max(hour) FROM hours)) AS silent_until,
    date_diff('hour', silent_from, coalesce(later.hour, (SELECT max(hour) FROM hours))) AS silent_hours,
    earlier.pings AS pings_before,
    coalesce(later.pings, 0) AS pings_after,
    later.hour IS NULL AS ongoing
FROM hours AS earlier
ASOF LEFT JOIN hours AS later ON earlier.ping_kind = later.ping_kind AND earlier.hour < later.hour
WHERE coalesce(later.hour, (SELECT max(hour) FROM hours)) > earlier.hour + INTERVAL 1 HOUR
