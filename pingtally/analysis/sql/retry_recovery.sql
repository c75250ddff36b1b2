SELECT
    component,
    least(number, 10)::INT AS attempt_number,
    count(*) AS attempts,
    count(*) FILTER (failed) AS failures,
    count(*) FILTER (previous_failed) AS after_failure,
    count(*) FILTER (previous_failed AND NOT failed) AS recoveries,
    count(*) FILTER (NOT previous_failed AND failed) AS relapses
FROM ${attempt_sequences}
GROUP BY ALL
