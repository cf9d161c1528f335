-- Reference result of zone_hourly_speed_change, in DuckDB SQL over the landed tables.
WITH g AS (
  SELECT conzoneName AS conzonename, dt, hh, CASE WHEN regexp_full_match(dt || hh, '[0-9]{10}') THEN try_strptime(dt || hh, '%Y%m%d%H') END AS hour_start,
         avg(speed) AS avg_speed, count(*) AS n_rows
  FROM hourly_batch
  WHERE conzoneName IS NOT NULL AND regexp_full_match(dt || hh, '[0-9]{10}')
    AND try_strptime(dt || hh, '%Y%m%d%H') IS NOT NULL
  GROUP BY conzoneName, dt, hh),
p AS (
  SELECT a.conzonename, a.dt, a.hh, a.avg_speed, a.n_rows, b.avg_speed AS prev_avg_speed
  FROM g a LEFT JOIN g b
    ON b.conzonename = a.conzonename AND b.hour_start = a.hour_start - INTERVAL 1 HOUR)
SELECT *, avg_speed - prev_avg_speed AS speed_change FROM p
