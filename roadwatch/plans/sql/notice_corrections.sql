-- Fine notices over the reports on time and over all reports, and how the two differ.
WITH arrivals AS (
  SELECT received_at, max(max(time_s)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM position_reports GROUP BY received_at
), versions AS (
  SELECT 'final' AS version, vid, time_s::BIGINT AS time_s, spd, seg FROM position_reports WHERE vid <> 0
  UNION ALL
  SELECT 'sent', vid, time_s::BIGINT, spd, seg FROM position_reports JOIN arrivals USING (received_at)
  WHERE vid <> 0 AND coalesce(time_s >= max_seen::BIGINT - 60, true)
), seconds AS (
  SELECT version, vid, time_s, max(spd) AS spd FROM versions WHERE spd IS NOT NULL GROUP BY ALL
), begun AS (
  SELECT *, CASE WHEN lag(spd) OVER w > 90 AND time_s - lag(time_s) OVER w < 120 THEN 0 ELSE 1 END AS new
  FROM seconds WINDOW w AS (PARTITION BY version, vid ORDER BY time_s)
), offences AS (
  SELECT *, sum(new) OVER (PARTITION BY version, vid ORDER BY time_s) AS n FROM begun
), zone AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER w < 120 THEN 0 ELSE 1 END AS new
  FROM versions WHERE seg BETWEEN 52 AND 56 WINDOW w AS (PARTITION BY version, vid ORDER BY time_s)
), crossings AS (
  SELECT *, sum(new) OVER (PARTITION BY version, vid ORDER BY time_s ROWS UNBOUNDED PRECEDING) AS n FROM zone
), notices AS (
  SELECT version, vid, 'speed' AS kind, min(time_s) AS time_start, max(time_s) AS time_end, max(spd) AS max_spd
  FROM offences WHERE spd > 90 GROUP BY version, vid, n
  UNION ALL
  SELECT version, vid, 'average', min(time_s), max(time_s), NULL FROM crossings GROUP BY version, vid, n
  HAVING bool_or(seg = 52) AND bool_or(seg = 56) AND max(time_s) - min(time_s) < 300
)
SELECT vid, kind, time_start,
       CASE WHEN s.version IS NULL THEN 'issue' WHEN f.version IS NULL THEN 'withdraw' ELSE 'change' END AS action,
       f.time_end, f.max_spd
FROM (FROM notices WHERE version = 'sent') s FULL JOIN (FROM notices WHERE version = 'final') f USING (vid, kind, time_start)
WHERE s.version IS NULL OR f.version IS NULL OR s.time_end <> f.time_end OR s.max_spd IS DISTINCT FROM f.max_spd
