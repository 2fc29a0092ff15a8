-- Whole reports strictly faster than 90 mph.
SELECT time_s, vid, spd, xway, lane, dir, seg, pos, received_at FROM position_reports WHERE spd > 90
