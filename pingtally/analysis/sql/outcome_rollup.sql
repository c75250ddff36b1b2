WITH clients AS (
    SELECT
        min(date) AS date,
        first(app_build ORDER BY submitted, document_id) AS app_build,
        list_distinct(flatten(list(failed))) AS failed
    FROM ${unified_rows}
    WHERE date >= '2020-01-10'
    GROUP BY client_id
)
SELECT
    ['date_build', 'date', 'build', 'total'][grouping(date, app_build) + 1] AS level,
    date,
    app_build,
    count(*) AS attempts,
    count(*) FILTER (len(failed) = 0) AS successes,
    count(*) FILTER (len(failed) BETWEEN 1 AND 10) AS partial_successes,
    count(*) FILTER (len(failed) = 11) AS failures,
    successes / attempts AS success_rate
FROM clients
GROUP BY CUBE (date, app_build)
HAVING attempts > 0
