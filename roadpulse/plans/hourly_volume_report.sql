-- Reference result of hourly_volume_report, in DuckDB SQL over the landed tables.
WITH b AS (SELECT * FROM hourly_batch)
SELECT CAST(hh AS INTEGER) AS hour_time, CAST(sum(trafficAmout) AS BIGINT) AS sum_trafficamout
FROM b GROUP BY hh ORDER BY hour_time
