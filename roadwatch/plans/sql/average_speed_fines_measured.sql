-- Fines where the distance covered in the zone implies more than 60 mph.
SELECT vid, min(time_s) AS time_start, max(time_s) AS time_end
FROM position_reports WHERE seg BETWEEN 52 AND 56 AND pos IS NOT NULL GROUP BY vid
HAVING bool_or(seg = 52) AND bool_or(seg = 56)
   AND CAST(max(pos) - min(pos) AS BIGINT) * 3600 > CAST(60 * 1609 AS BIGINT) * (max(time_s) - min(time_s))
