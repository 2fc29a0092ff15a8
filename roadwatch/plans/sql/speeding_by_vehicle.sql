-- Per vehicle with speeding reports: count, top speed and time span.
SELECT vid, count(*) AS fines, max(spd) AS max_spd, min(time_s) AS first_time, max(time_s) AS last_time
FROM position_reports WHERE spd > 90 GROUP BY vid
