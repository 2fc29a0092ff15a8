-- Speed fines as six comma-and-space separated fields; null as an empty field.
SELECT concat_ws(', ', coalesce(CAST(time_s AS VARCHAR), ''), coalesce(CAST(vid AS VARCHAR), ''),
                 coalesce(CAST(xway AS VARCHAR), ''), coalesce(CAST(seg AS VARCHAR), ''),
                 coalesce(CAST(dir AS VARCHAR), ''), coalesce(CAST(spd AS VARCHAR), '')) AS line
FROM position_reports WHERE spd > 90
