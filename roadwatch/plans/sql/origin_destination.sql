-- Trips between segments, split where a vehicle's reports are 120 s or more apart.
WITH seconds AS (
  SELECT vid, xway, dir, time_s, min(seg) AS seg FROM position_reports
  WHERE seg IS NOT NULL AND vid <> 0 GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) < 120 THEN 0 ELSE 1 END AS new
  FROM seconds
), tripped AS (
  SELECT *, sum(new) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS trip FROM marked
), trips AS (
  SELECT xway, dir, arg_min(seg, time_s) AS from_seg, arg_max(seg, time_s) AS to_seg, max(time_s) - min(time_s) AS duration
  FROM tripped GROUP BY vid, xway, dir, trip
)
SELECT xway, dir, from_seg, to_seg, count(*) AS trips, avg(duration) AS avg_seconds, median(duration) AS median_seconds
FROM trips GROUP BY ALL
