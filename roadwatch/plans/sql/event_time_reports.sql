-- Every report with its event time and lateness flag.
WITH per_arrival AS (
  SELECT received_at, max(time_s) AS m FROM position_reports GROUP BY received_at
), seen AS (
  SELECT received_at,
         max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM per_arrival
)
SELECT r.time_s, r.vid, r.spd, r.xway, r.lane, r.dir, r.seg, r.pos, r.received_at,
       to_timestamp(r.time_s) AS event_time,
       coalesce(r.time_s < s.max_seen - 60, false) AS late
FROM position_reports r JOIN seen s USING (received_at)
