-- Per vehicle and window [w, w + 120), w a multiple of 30: last time and speed sum.
SELECT vid, CAST(time_s - ((time_s % 30) + 30) % 30 - 30 * k AS INTEGER) AS window_start,
       max(time_s) AS last_time, CAST(sum(spd) AS BIGINT) AS sum_spd
FROM position_reports, range(4) t(k)
GROUP BY 1, 2
