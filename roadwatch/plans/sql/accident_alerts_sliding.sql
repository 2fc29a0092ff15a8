-- Per vehicle, place and sliding window with at least four stopped reports.
SELECT CAST(time_s - ((time_s % 30) + 30) % 30 - 30 * k AS INTEGER) AS window_start,
       min(time_s) AS time_start, max(time_s) AS time_end, vid, xway, seg, dir, pos
FROM position_reports, range(4) t(k)
WHERE spd = 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
GROUP BY window_start, vid, xway, seg, dir, pos
HAVING count(*) >= 4
