-- Pairs of vehicle ids with overlapping alerts at one position.
WITH stops AS (
  SELECT *, lag(time_s, 3) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time_s) AS time_start
  FROM position_reports
  WHERE spd = 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), alerts AS (
  SELECT time_start, time_s AS time_end, vid, xway, seg, dir, pos FROM stops WHERE time_s - time_start < 120
)
SELECT DISTINCT a.xway, a.dir, a.seg, a.pos, a.vid AS vid_a, b.vid AS vid_b
FROM alerts a JOIN alerts b
  ON a.xway = b.xway AND a.dir = b.dir AND a.seg = b.seg AND a.pos = b.pos AND a.vid < b.vid
 AND a.time_start <= b.time_end AND b.time_start <= a.time_end
