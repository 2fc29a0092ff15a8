-- Per segment and sliding two-minute window: reports, vehicles, mean speed.
SELECT xway, dir, seg, CAST(time_s - ((time_s % 30) + 30) % 30 - 30 * k AS INTEGER) AS window_start,
       count(*) AS reports, count(DISTINCT vid) AS vehicles, avg(spd) AS avg_spd
FROM position_reports, range(4) t(k)
WHERE seg IS NOT NULL
GROUP BY 1, 2, 3, 4
