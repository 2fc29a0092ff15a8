-- All reports by vehicle, then time, then the other fields, nulls first.
SELECT time_s, vid, spd, xway, lane, dir, seg, pos, received_at FROM position_reports
ORDER BY vid NULLS FIRST, time_s NULLS FIRST, spd NULLS FIRST, xway NULLS FIRST, lane NULLS FIRST,
         dir NULLS FIRST, seg NULLS FIRST, pos NULLS FIRST, received_at NULLS FIRST
