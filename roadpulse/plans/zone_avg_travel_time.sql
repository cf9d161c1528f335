-- Reference result of zone_avg_travel_time, in DuckDB SQL over the landed tables.
WITH b AS (SELECT * FROM hourly_batch)
SELECT conzoneName AS conzonename, avg(timeAvg) AS avg_timeAvg, count(*) AS n_rows FROM b GROUP BY conzoneName
