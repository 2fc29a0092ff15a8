-- Per expressway, direction and segment: speeding reports and vehicles.
SELECT xway, dir, seg, count(*) AS reports, count(DISTINCT vid) AS vehicles
FROM position_reports WHERE spd > 90 AND seg IS NOT NULL GROUP BY xway, dir, seg
