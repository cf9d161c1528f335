-- Reference result of consolidate_hours, in DuckDB SQL over the landed tables.
WITH c AS (
  SELECT DISTINCT CAST(hh AS INTEGER) AS hour_time, idx, conzoneId, conzoneName, grade, routeName, routeNo, shareRatio, speed, stdDate, stdHour, timeAvg, trafficAmout, updownTypeCode, vdsId
  FROM hourly_batch WHERE dt = '20260302' AND hh IN ('10','11','12','13','14','16','17','18','19','20'))
SELECT hour_time, idx, conzoneName, routeName, routeNo, speed, timeAvg, trafficAmout, stdHour FROM c
