-- Reference result of zone_peak_hour, in DuckDB SQL over the landed tables.
WITH g AS (
  SELECT conzoneName AS conzonename, CAST(hh AS INTEGER) AS hour_time,
         CAST(sum(trafficAmout) AS BIGINT) AS hour_volume, count(*) AS n_rows
  FROM hourly_batch WHERE conzoneName IS NOT NULL GROUP BY conzoneName, CAST(hh AS INTEGER)),
t AS (SELECT *, CAST(sum(hour_volume) OVER (PARTITION BY conzonename) AS BIGINT) AS zone_volume FROM g),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY conzonename ORDER BY hour_volume DESC) AS INTEGER) AS ranking1,
         CAST(row_number() OVER (PARTITION BY conzonename ORDER BY hour_volume DESC, hour_time) AS INTEGER) AS ranking2
  FROM t WHERE hour_volume IS NOT NULL)
SELECT *, CASE WHEN zone_volume > 0 THEN hour_volume / zone_volume END AS peak_share FROM r WHERE ranking1 <= 1
