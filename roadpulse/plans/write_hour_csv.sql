-- Reference result of write_hour_csv, in DuckDB SQL over the landed tables.
WITH b AS (SELECT * FROM hourly_batch)
SELECT idx, conzoneName, routeNo, stdHour, speed, timeAvg, dt, hh FROM b
