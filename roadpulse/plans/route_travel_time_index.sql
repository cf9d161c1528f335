-- Reference result of route_travel_time_index, in DuckDB SQL over the landed tables.
WITH h AS (
  SELECT routeNo AS routeno, CAST(hh AS INTEGER) AS hour_time, count(*) AS n_rows, avg(timeAvg) AS avg_timeavg
  FROM hourly_batch
  WHERE routeNo IS NOT NULL AND timeAvg >= 0
  GROUP BY routeNo, CAST(hh AS INTEGER)),
f AS (SELECT *, min(avg_timeavg) OVER (PARTITION BY routeno) AS free_flow_timeavg FROM h)
SELECT *, CASE WHEN free_flow_timeavg > 0 THEN avg_timeavg / free_flow_timeavg END AS travel_time_index FROM f
