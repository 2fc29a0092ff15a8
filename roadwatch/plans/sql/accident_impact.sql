-- Traffic in the mile behind each accident, in the five minutes before it and while it lasts.
WITH stops AS (
  SELECT *, lag(time_s, 3) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time_s) AS time_start
  FROM position_reports
  WHERE spd = 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), alerts AS (
  SELECT time_start, time_s AS time_end, vid, xway, dir, seg, pos FROM stops WHERE time_s - time_start < 120
), ordered AS (
  SELECT *, max(time_end) OVER (PARTITION BY xway, dir, seg, pos ORDER BY time_start, time_end, vid
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM alerts
), marked AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR time_start > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY xway, dir, seg, pos ORDER BY time_start, time_end, vid ROWS UNBOUNDED PRECEDING) AS n
  FROM ordered
), accidents AS (
  SELECT xway, dir, seg, pos, min(time_start) AS first_time, max(time_end) AS last_time, count(DISTINCT vid) AS vehicles
  FROM marked GROUP BY xway, dir, seg, pos, n
)
SELECT a.xway, a.dir, a.seg, a.pos, a.first_time, a.last_time, a.vehicles,
       count(*) FILTER (r.time_s < a.first_time) AS reports_before, avg(r.spd) FILTER (r.time_s < a.first_time) AS avg_before,
       count(*) FILTER (r.time_s >= a.first_time) AS reports_during, avg(r.spd) FILTER (r.time_s >= a.first_time) AS avg_during
FROM accidents a LEFT JOIN position_reports r
  ON r.xway = a.xway AND r.dir = a.dir AND r.spd IS NOT NULL
 AND CASE WHEN a.dir = 0 THEN a.pos - r.pos ELSE r.pos - a.pos END BETWEEN 1 AND 1609
 AND r.time_s BETWEEN a.first_time - 300 AND a.last_time
GROUP BY ALL
