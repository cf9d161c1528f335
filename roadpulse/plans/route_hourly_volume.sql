-- Reference result of route_hourly_volume, in DuckDB SQL over the landed tables.
WITH b AS (SELECT * FROM hourly_batch)
SELECT routeName AS routename, CAST(hh AS INTEGER) AS hour_time,
       CAST(sum(trafficAmout) AS BIGINT) AS sum_trafficamout, count(*) AS n_rows
FROM b GROUP BY routeName, hh
