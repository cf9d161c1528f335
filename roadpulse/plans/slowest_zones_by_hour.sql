-- Reference result of slowest_zones_by_hour, in DuckDB SQL over the landed tables.
WITH g AS (
  SELECT CAST(hh AS INTEGER) AS hour_time, conzoneName AS conzonename, avg(speed) AS avg_speed, count(*) AS n_rows
  FROM hourly_batch WHERE conzoneName IS NOT NULL GROUP BY hh, conzoneName),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY hour_time ORDER BY avg_speed) AS INTEGER) AS ranking1,
         CAST(row_number() OVER (PARTITION BY hour_time ORDER BY avg_speed, conzonename) AS INTEGER) AS ranking2
  FROM g WHERE avg_speed IS NOT NULL)
SELECT * FROM r WHERE ranking1 <= 3
