-- Zone crossings per vehicle, split at gaps of 120 s or more.
WITH zone AS (SELECT * FROM position_reports WHERE seg BETWEEN 52 AND 56),
marked AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER (PARTITION BY vid ORDER BY time_s) < 120 THEN 0 ELSE 1 END AS new
  FROM zone
), tripped AS (
  SELECT *, sum(new) OVER (PARTITION BY vid ORDER BY time_s, new DESC ROWS UNBOUNDED PRECEDING) AS trip FROM marked
), trips AS (
  SELECT vid, min(time_s) AS time_start, max(time_s) AS time_end, max(time_s) - min(time_s) AS elapsed,
         bool_or(seg = 52) AS in_first, bool_or(seg = 56) AS in_last, min(pos) AS min_pos, max(pos) AS max_pos
  FROM tripped GROUP BY vid, trip
)
SELECT * FROM trips
