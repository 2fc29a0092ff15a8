-- Measured average speed across the zone per vehicle seen at both ends.
SELECT vid, min(time_s) AS time_start, max(time_s) AS time_end, max(pos) - min(pos) AS distance,
       CAST(max(pos) - min(pos) AS DOUBLE) * 3600 / (1609.0 * (max(time_s) - min(time_s))) AS avg_mph
FROM position_reports WHERE seg BETWEEN 52 AND 56 AND pos IS NOT NULL GROUP BY vid
HAVING bool_or(seg = 52) AND bool_or(seg = 56) AND max(time_s) > min(time_s)
