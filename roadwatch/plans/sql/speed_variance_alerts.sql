-- Segments and sliding two-minute windows whose speeds have a standard deviation above 20 mph.
SELECT xway, dir, seg, CAST(time_s - ((time_s % 30) + 30) % 30 - 30 * k AS INTEGER) AS window_start,
       count(*) AS reports, min(spd) AS min_spd, max(spd) AS max_spd, avg(spd) AS avg_spd, stddev_pop(spd) AS spread
FROM position_reports, range(4) t(k)
WHERE seg IS NOT NULL AND spd IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) * sum(CAST(spd AS BIGINT) * spd) - sum(spd) * sum(spd) > 400 * count(*) * count(*)
