-- Consecutive distinct report times of a vehicle more than 30 s apart.
WITH times AS (SELECT DISTINCT vid, time_s FROM position_reports),
gaps AS (
  SELECT vid, lag(time_s) OVER (PARTITION BY vid ORDER BY time_s) AS prev_time, time_s AS next_time FROM times
)
SELECT vid, prev_time, next_time, next_time - prev_time AS gap FROM gaps WHERE next_time - prev_time > 30
