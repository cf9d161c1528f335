-- Reference result of top_routes_by_speed, in DuckDB SQL over the landed tables.
WITH avgs AS (SELECT routeName AS routename, avg(speed) AS avg_speed FROM hourly_batch GROUP BY routeName),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY avg_speed DESC NULLS LAST) AS INTEGER) AS ranking1 FROM avgs)
SELECT routename, avg_speed, ranking1,
       CAST(row_number() OVER (ORDER BY avg_speed DESC NULLS LAST, routename ASC NULLS FIRST) AS INTEGER) AS ranking2
FROM ranked WHERE ranking1 <= 5
