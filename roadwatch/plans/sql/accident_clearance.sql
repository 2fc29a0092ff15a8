-- Per accident episode, the vehicle's next moving report and the seconds until it.
WITH stops AS (
  SELECT *, lag(time_s, 3) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time_s) AS time_start
  FROM position_reports
  WHERE spd = 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), alerts AS (
  SELECT time_start, time_s AS time_end, vid, xway, seg, dir, pos FROM stops WHERE time_s - time_start < 120
), ordered AS (
  SELECT *, max(time_end) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time_start, time_end
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM alerts
), marked AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR time_start > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time_start, time_end ROWS UNBOUNDED PRECEDING) AS ep
  FROM ordered
), episodes AS (
  SELECT vid, xway, dir, seg, pos, min(time_start) AS first_time, max(time_end) AS last_time
  FROM marked GROUP BY vid, xway, dir, seg, pos, ep
)
SELECT e.vid, e.xway, e.dir, e.seg, e.pos, e.first_time, e.last_time,
       (SELECT min(r.time_s) FROM position_reports r WHERE r.vid = e.vid AND r.spd > 0 AND r.time_s > e.last_time) AS moving_again,
       (SELECT min(r.time_s) FROM position_reports r WHERE r.vid = e.vid AND r.spd > 0 AND r.time_s > e.last_time) - e.last_time AS clearance_s
FROM episodes e
