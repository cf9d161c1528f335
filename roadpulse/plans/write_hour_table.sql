-- Reference result of write_hour_table, in DuckDB SQL over the landed tables.
WITH b AS (SELECT * FROM hourly_batch)
SELECT idx, conzoneName, routeNo, speed, timeAvg, trafficAmout, dt, hh FROM b
