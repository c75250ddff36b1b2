SELECT
    component,
    failure_code,
    CASE next_failed WHEN true THEN 'failed' WHEN false THEN 'passed' ELSE 'none' END
        AS next_result,
    CASE WHEN next_failed THEN next_failure_code END AS next_code,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY component, failure_code) AS share
FROM ${attempt_sequences}
WHERE failed
GROUP BY component, failure_code, next_result, next_code
