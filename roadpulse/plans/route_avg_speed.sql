-- Reference result of route_avg_speed, in DuckDB SQL over the landed tables.
WITH b AS (SELECT * FROM hourly_batch)
SELECT routeName AS routename, avg(speed) AS avg_speed, count(*) AS n_rows FROM b GROUP BY routeName
