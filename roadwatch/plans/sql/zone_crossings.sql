-- Per vehicle in the zone: time span, end segments seen and positions covered.
SELECT vid, min(time_s) AS time_start, max(time_s) AS time_end, max(time_s) - min(time_s) AS elapsed,
       bool_or(seg = 52) AS in_first, bool_or(seg = 56) AS in_last, min(pos) AS min_pos, max(pos) AS max_pos
FROM position_reports WHERE seg BETWEEN 52 AND 56 GROUP BY vid
