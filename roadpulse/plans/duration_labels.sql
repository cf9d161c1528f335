-- Reference result of duration_labels, in DuckDB SQL over the landed tables.
WITH t AS (SELECT DISTINCT timeAvg FROM hourly_batch WHERE timeAvg IS NOT NULL)
SELECT timeAvg, CASE WHEN timeAvg < 60 THEN timeAvg || '분' ELSE (CASE WHEN timeAvg // 1440 = 0 THEN '' WHEN timeAvg // 1440 = 1 THEN '1 day, ' ELSE (timeAvg // 1440) || ' days, ' END) || ((timeAvg % 1440) // 60) || '시간 ' || lpad(CAST(timeAvg % 60 AS VARCHAR), 2, '0') || '분' END AS duration_label FROM t
