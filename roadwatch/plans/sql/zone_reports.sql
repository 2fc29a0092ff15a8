-- Whole reports in segments 52 to 56.
SELECT time_s, vid, spd, xway, lane, dir, seg, pos, received_at FROM position_reports
WHERE seg BETWEEN 52 AND 56
