-- Speed fines and fined vehicles per expressway and hour of event time.
SELECT xway, CAST(floor(time_s / 3600) AS INTEGER) AS hour, count(*) AS fines, count(DISTINCT vid) AS vehicles
FROM position_reports WHERE spd > 90 GROUP BY xway, hour
