-- One fine per report strictly faster than 90 mph.
SELECT time_s, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90
