-- Reports received more than once, with copies and first and last arrival.
SELECT time_s, vid, spd, xway, lane, dir, seg, pos, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM position_reports GROUP BY time_s, vid, spd, xway, lane, dir, seg, pos
HAVING count(*) > 1
