-- Per exact position: stopped reports, vehicles and time span.
SELECT xway, dir, seg, pos, count(*) AS reports, count(DISTINCT vid) AS vehicles,
       min(time_s) AS first_time, max(time_s) AS last_time
FROM position_reports
WHERE spd = 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
GROUP BY xway, dir, seg, pos
