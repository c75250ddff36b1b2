WITH first_days AS (
    SELECT
        client_id,
        date AS cohort_date,
        CASE len(failed) WHEN 0 THEN 'success' WHEN 11 THEN 'failure' ELSE 'partial' END AS outcome
    FROM ${clients_per_day}
    WHERE client_id IS NOT NULL
    QUALIFY date = min(date) OVER (PARTITION BY client_id)
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date, outcome) AS cohort_size FROM first_days
)
SELECT
    cohort_date,
    outcome,
    (date - cohort_date)::INT AS days_after,
    cohort_size,
    count(DISTINCT client_id) FILTER (kind = 'baseline') AS on_new_app,
    count(DISTINCT client_id) FILTER (kind = 'legacy') AS on_legacy_app
FROM cohorts
JOIN ${stable_activity} USING (client_id)
WHERE kind <> 'migration' AND date > cohort_date
GROUP BY ALL
