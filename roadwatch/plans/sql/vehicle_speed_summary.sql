-- Per vehicle: reports, time span and speed range.
SELECT vid, count(*) AS reports, min(time_s) AS first_time, max(time_s) AS last_time,
       min(spd) AS min_spd, max(spd) AS max_spd, avg(spd) AS avg_spd
FROM position_reports GROUP BY vid
