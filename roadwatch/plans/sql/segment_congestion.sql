-- Runs of at least five consecutive windows with a segment mean speed under 40 mph.
WITH windows AS (
  SELECT xway, dir, seg, CAST(time_s - ((time_s % 30) + 30) % 30 - 30 * k AS INTEGER) AS window_start,
         avg(spd) AS avg_spd
  FROM position_reports, range(4) t(k) WHERE seg IS NOT NULL
  GROUP BY 1, 2, 3, 4
), slow AS (
  SELECT *, CASE WHEN window_start - lag(window_start) OVER (PARTITION BY xway, dir, seg ORDER BY window_start) <= 30
            THEN 0 ELSE 1 END AS new
  FROM windows WHERE avg_spd < 40
), runs AS (
  SELECT *, sum(new) OVER (PARTITION BY xway, dir, seg ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS run FROM slow
)
SELECT xway, dir, seg, min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) AS windows, min(avg_spd) AS min_avg_spd
FROM runs GROUP BY xway, dir, seg, run HAVING count(*) >= 5
