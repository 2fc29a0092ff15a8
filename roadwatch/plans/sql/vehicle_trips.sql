-- Trips per vehicle, split where report times are 120 s or more apart.
WITH marked AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER (PARTITION BY vid ORDER BY time_s) < 120 THEN 0 ELSE 1 END AS new
  FROM position_reports
), tripped AS (
  SELECT *, sum(new) OVER (PARTITION BY vid ORDER BY time_s, new DESC ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked
)
SELECT vid, min(time_s) AS time_start, max(time_s) AS time_end, count(*) AS reports,
       min(seg) AS min_seg, max(seg) AS max_seg, max(pos) - min(pos) AS distance
FROM tripped GROUP BY vid, trip
