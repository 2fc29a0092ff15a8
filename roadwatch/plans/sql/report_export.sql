-- Every report's eight fields.
SELECT time_s, vid, spd, xway, lane, dir, seg, pos FROM position_reports
