-- Reports of stopped vehicles.
SELECT time_s, vid, spd, xway, lane, dir, seg, pos FROM position_reports WHERE spd = 0
