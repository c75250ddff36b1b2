-- Stable pings before today and live pings of today. run numbers the three runs of a deployment,
-- and is null before the history starts.
SELECT *, CASE WHEN date >= '2020-01-10' THEN greatest(date - DATE '2020-02-07', 0) END AS run
FROM ${migration_rows}
WHERE CASE side WHEN 'live' THEN date = '2020-02-09' ELSE date < '2020-02-09' END
