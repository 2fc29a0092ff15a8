-- Reports per lane class and the ramp share, per expressway, direction and segment.
SELECT xway, dir, seg, count(*) AS reports,
       count(*) FILTER (WHERE lane = 0) AS entry_ramp,
       count(*) FILTER (WHERE lane BETWEEN 1 AND 3) AS travel,
       count(*) FILTER (WHERE lane = 4) AS exit_ramp,
       count(*) FILTER (WHERE lane IS NULL) AS no_lane,
       CASE WHEN count(lane) > 0
            THEN CAST(count(*) FILTER (WHERE lane = 0 OR lane = 4) AS DOUBLE) / count(lane) END AS ramp_share
FROM position_reports WHERE seg IS NOT NULL GROUP BY xway, dir, seg
