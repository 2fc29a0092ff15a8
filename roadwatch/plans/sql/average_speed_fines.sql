-- Vehicles seen in segments 52 and 56 whose zone span is under 300 s.
SELECT vid, min(time_s) AS time_start, max(time_s) AS time_end
FROM position_reports WHERE seg BETWEEN 52 AND 56 GROUP BY vid
HAVING bool_or(seg = 52) AND bool_or(seg = 56) AND max(time_s) - min(time_s) < 300
