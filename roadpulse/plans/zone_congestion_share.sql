-- Reference result of zone_congestion_share, in DuckDB SQL over the landed tables.
WITH g AS (
  SELECT conzoneName AS conzonename, CAST(hh AS INTEGER) AS hour_time, count(*) AS n_rows,
         count(*) FILTER (WHERE grade = '3') AS n_congested
  FROM hourly_batch GROUP BY conzoneName, hh)
SELECT *, n_congested / n_rows AS congested_share FROM g
