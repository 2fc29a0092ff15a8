-- Each passing of one end of the control zone, and the next one if it is the other end.
WITH seconds AS (
  SELECT vid, xway, dir, time_s::BIGINT AS t, min(pos)::BIGINT AS p
  FROM position_reports WHERE vid <> 0 AND pos IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT *, lag(t) OVER w AS t0, lag(p) OVER w AS p0 FROM seconds WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY t)
), runs AS (
  SELECT *, sum((t - t0 >= 120)::INT) OVER (PARTITION BY vid, xway, dir ORDER BY t) AS gaps FROM steps
), passings AS (
  SELECT *, row_number() OVER (PARTITION BY vid, xway, dir ORDER BY t, CASE WHEN p > p0 THEN line ELSE -line END) AS n,
         t0 + (line - p0) * (t - t0) / (p - p0)::DOUBLE AS moment,
         (t0 * (p - p0) + (line - p0) * (t - t0))::HUGEINT AS num, (p - p0)::HUGEINT AS den
  FROM runs, (VALUES (83668), (91713)) ends(line) WHERE (p0 < line) <> (p < line)
)
SELECT a.vid, a.xway, a.dir, CASE a.line WHEN 83668 THEN 52 ELSE 56 END AS from_seg, a.t0 AS time_before, a.moment AS time_in,
       b.moment - a.moment AS seconds, 18000 / (b.moment - a.moment) AS avg_mph,
       (b.num * a.den - a.num * b.den - 300 * a.den * b.den) * sign(a.den * b.den) < 0 AS fined
FROM passings a JOIN passings b ON b.vid = a.vid AND b.xway = a.xway AND b.dir = a.dir AND b.n = a.n + 1
WHERE a.line <> b.line AND a.gaps = b.gaps AND a.t - a.t0 < 120
