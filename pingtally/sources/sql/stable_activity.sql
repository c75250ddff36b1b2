-- The stable pings of all kinds that name their client.
SELECT * FROM ${activity_rows} WHERE side = 'stable' AND client_id IS NOT NULL
