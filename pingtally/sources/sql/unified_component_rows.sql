-- The rows per component of the same pings as unified_rows.
SELECT *, CASE WHEN date >= '2020-01-10' THEN greatest(date - DATE '2020-02-07', 0) END AS run
FROM ${component_rows}
WHERE CASE side WHEN 'live' THEN date = '2020-02-09' ELSE date < '2020-02-09' END
