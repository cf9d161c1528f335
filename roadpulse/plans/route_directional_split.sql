-- Reference result of route_directional_split, in DuckDB SQL over the landed tables.
WITH g AS (
  SELECT routeNo AS routeno, CAST(hh AS INTEGER) AS hour_time, count(*) AS n_rows,
         CAST(sum(CASE WHEN updownTypeCode = 'S' THEN trafficAmout END) AS BIGINT) AS volume_s,
         CAST(sum(CASE WHEN updownTypeCode = 'E' THEN trafficAmout END) AS BIGINT) AS volume_e
  FROM hourly_batch
  WHERE routeNo IS NOT NULL AND updownTypeCode IN ('S', 'E')
  GROUP BY routeNo, CAST(hh AS INTEGER))
SELECT *, CASE WHEN coalesce(volume_s, 0) + coalesce(volume_e, 0) > 0
               THEN coalesce(volume_s, 0) / (coalesce(volume_s, 0) + coalesce(volume_e, 0)) END AS share_s
FROM g
