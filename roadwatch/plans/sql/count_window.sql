-- Per stopped report: size and first time of its window of the last four stops of its vehicle.
SELECT vid, time_s,
       CAST(least(row_number() OVER w, 4) AS INTEGER) AS window_size,
       min(time_s) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS first_time
FROM position_reports WHERE spd = 0
WINDOW w AS (PARTITION BY vid ORDER BY time_s)
