-- Reference result of top_zones_by_travel_time, in DuckDB SQL over the landed tables.
WITH avgs AS (SELECT conzoneName AS conzonename, avg(timeAvg) AS avg_timeAvg FROM hourly_batch GROUP BY conzoneName),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY avg_timeAvg DESC NULLS LAST) AS INTEGER) AS ranking1 FROM avgs)
SELECT conzonename, avg_timeAvg, ranking1,
       CAST(row_number() OVER (ORDER BY avg_timeAvg DESC NULLS LAST, conzonename ASC NULLS FIRST) AS INTEGER) AS ranking2
FROM ranked WHERE ranking1 <= 5
