-- One row per migration ping and component. first_copy marks the earliest row of a document.
WITH numbered AS (
    SELECT
        *, row_number() OVER (PARTITION BY side, document_id ORDER BY submitted) = 1 AS first_copy
    FROM ${migration_rows}
), parts AS (
    SELECT
        side, first_copy, date, submitted, document_id, client_id, app_build, versions,
        unnest(components) AS component,
        unnest(flags) AS flag,
        unnest(failure_codes) AS failure_code,
        unnest(success_codes) AS success_code,
        unnest(durations) AS duration
    FROM numbered
)
SELECT
    * EXCLUDE (versions),
    list_filter(versions, lambda entry: entry.key = component)[1].value AS version,
    coalesce(flag, false) AS failed,
    flag IS NOT NULL
        OR version IS NOT NULL
        OR (component = 'settings' AND success_code IS NOT NULL)
        OR (
            component = 'addons'
            AND list_filter(versions, lambda entry: entry.key = '__other__')[1].value IS NOT NULL
        ) AS attempted
FROM parts
