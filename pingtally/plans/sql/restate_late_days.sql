WITH late AS (
    SELECT * FROM ${late_pings} WHERE date >= '2020-01-10'
), codes AS (
    SELECT date, submitted, versions, unnest(components) AS component, unnest(failure_codes) AS used
    FROM (SELECT * FROM ${migration_rows} WHERE side = 'stable' UNION ALL SELECT * FROM late)
    WHERE date BETWEEN '2020-01-10' AND '2020-02-08'
), counts AS (
    SELECT
        date,
        date_trunc('minute', submitted) AS minute,
        component,
        list_filter(versions, lambda entry: entry.key = component)[1].value AS version,
        coalesce(label, used::VARCHAR) AS failure_reason,
        count(*) AS count
    FROM codes
    LEFT JOIN reason_codes ON kind = 'failure' AND code = used
    WHERE used IS NOT NULL
    GROUP BY ALL
)
SELECT *, date IN (SELECT date FROM late) AS restated FROM counts
