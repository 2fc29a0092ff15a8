-- A stopped report whose third predecessor at the same place is under 120 s earlier.
WITH stops AS (
  SELECT *, lag(time_s, 3) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time_s) AS time_start
  FROM position_reports
  WHERE spd = 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), alerts AS (
  SELECT time_start, time_s AS time_end, vid, xway, seg, dir, pos FROM stops WHERE time_s - time_start < 120
)
SELECT * FROM alerts
