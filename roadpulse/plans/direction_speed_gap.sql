-- Reference result of direction_speed_gap, in DuckDB SQL over the landed tables.
WITH g AS (
  SELECT conzoneName AS conzonename, CAST(hh AS INTEGER) AS hour_time,
         count(speed) FILTER (WHERE updownTypeCode = 'S') AS n_s,
         avg(speed) FILTER (WHERE updownTypeCode = 'S') AS avg_speed_s,
         count(speed) FILTER (WHERE updownTypeCode = 'E') AS n_e,
         avg(speed) FILTER (WHERE updownTypeCode = 'E') AS avg_speed_e
  FROM hourly_batch
  WHERE conzoneName IS NOT NULL AND updownTypeCode IN ('S', 'E')
  GROUP BY conzoneName, hh)
SELECT *, avg_speed_s - avg_speed_e AS speed_gap FROM g
