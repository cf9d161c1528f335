-- Reference result of cast_measures, in DuckDB SQL over the landed tables.
WITH m AS (
  SELECT msg_offset, topic_partition, arrived_at, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
  FROM traffic_messages),
d AS (
  SELECT msg_offset, topic_partition, arrived_at,
         value->>'stdHour' AS stdHour,
         value->>'routeNo' AS routeNo,
         value->>'routeName' AS routeName,
         value->>'updownTypeCode' AS updownTypeCode,
         value->>'vdsId' AS vdsId,
         value->>'trafficAmout' AS trafficAmout,
         value->>'shareRatio' AS shareRatio,
         value->>'conzoneId' AS conzoneId,
         value->>'conzoneName' AS conzoneName,
         value->>'stdDate' AS stdDate,
         value->>'speed' AS speed,
         value->>'timeAvg' AS timeAvg,
         value->>'grade' AS grade
  FROM m WHERE is_object),
e AS (
  SELECT *, CASE WHEN regexp_full_match(stdDate || stdHour, '[0-9]{12}')
                 THEN try_strptime(stdDate || stdHour, '%Y%m%d%H%M') END AS ts
  FROM d),
s AS (
  SELECT * EXCLUDE (ts), ts AT TIME ZONE 'UTC' AS event_ts, strftime(ts, '%Y%m%d') AS dt, strftime(ts, '%H') AS hh, ts
  FROM e),
snaps AS (SELECT * FROM s WHERE ts IS NOT NULL)
SELECT msg_offset, CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(trafficAmout), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(trafficAmout), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(trafficAmout), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS BIGINT) AS trafficAmout, CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(shareRatio), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(shareRatio), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(shareRatio), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS BIGINT) AS shareRatio, CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(speed), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(speed), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(speed), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS BIGINT) AS speed, CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(timeAvg), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(timeAvg), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(timeAvg), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS BIGINT) AS timeAvg FROM s
