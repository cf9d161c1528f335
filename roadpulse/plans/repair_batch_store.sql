-- Reference result of repair_batch_store, in DuckDB SQL over the landed tables.
WITH snaps AS (SELECT DISTINCT * EXCLUDE (idx, dt, hh) FROM hourly_batch),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(stdDate || stdHour, '[0-9]{12}')
                 THEN try_strptime(stdDate || stdHour, '%Y%m%d%H%M') END AS ts
  FROM snaps),
keyed AS (SELECT * EXCLUDE (ts), strftime(ts, '%Y%m%d') AS dt, strftime(ts, '%H') AS hh FROM timed WHERE ts IS NOT NULL)
SELECT row_number() OVER (PARTITION BY dt, hh ORDER BY
         stdDate NULLS FIRST, stdHour NULLS FIRST, conzoneName NULLS FIRST, conzoneId NULLS FIRST, grade NULLS FIRST,
         routeName NULLS FIRST, routeNo NULLS FIRST, shareRatio NULLS FIRST, speed NULLS FIRST, timeAvg NULLS FIRST,
         trafficAmout NULLS FIRST, updownTypeCode NULLS FIRST, vdsId NULLS FIRST) - 1 AS idx,
       conzoneId, conzoneName, grade, routeName, routeNo, shareRatio, speed, stdDate, stdHour, timeAvg, trafficAmout,
       updownTypeCode, vdsId, dt, hh
FROM keyed
