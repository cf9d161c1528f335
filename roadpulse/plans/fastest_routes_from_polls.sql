-- Reference result of fastest_routes_from_polls, in DuckDB SQL over the landed tables.
WITH p AS (SELECT DISTINCT ON (poll_id) poll_id, polled_at, body FROM feed_polls),
env AS (
  SELECT poll_id, polled_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parsed
  FROM p),
env2 AS (
  SELECT poll_id, polled_at, body, parsed,
         CASE WHEN parsed THEN body->>'code' END AS code,
         CASE WHEN parsed THEN CAST(coalesce(json_array_length(body, '$.list'), 0) AS INTEGER) END AS n_readings
  FROM env),
succ AS (SELECT * FROM env2 WHERE parsed AND code = 'SUCCESS'),
lst AS (
  SELECT poll_id, unnest(l) AS j, unnest(range(len(l))) AS i
  FROM (SELECT poll_id, json_extract(body, '$.list[*]') AS l FROM succ)),
rd AS (
  SELECT poll_id, CAST(i AS INTEGER) AS pos,
         j->>'stdHour' AS stdHour,
         j->>'routeNo' AS routeNo,
         j->>'routeName' AS routeName,
         j->>'updownTypeCode' AS updownTypeCode,
         j->>'vdsId' AS vdsId,
         j->>'trafficAmout' AS trafficAmout,
         j->>'shareRatio' AS shareRatio,
         j->>'conzoneId' AS conzoneId,
         j->>'conzoneName' AS conzoneName,
         j->>'stdDate' AS stdDate,
         j->>'speed' AS speed,
         j->>'timeAvg' AS timeAvg,
         j->>'grade' AS grade
  FROM lst),
vr AS (
  SELECT * FROM rd
  WHERE trafficAmout IS DISTINCT FROM '-1' AND shareRatio IS DISTINCT FROM '-1' AND speed IS DISTINCT FROM '-1'),
merged AS (
  SELECT poll_id, conzoneName, CAST(min(pos) AS INTEGER) AS first_pos, CAST(count(*) AS INTEGER) AS n_cameras,
         arg_min_null(stdHour, pos) AS stdHour,
         arg_min_null(routeNo, pos) AS routeNo,
         arg_min_null(routeName, pos) AS routeName,
         arg_min_null(updownTypeCode, pos) AS updownTypeCode,
         arg_min_null(vdsId, pos) AS vdsId,
         arg_min_null(conzoneId, pos) AS conzoneId,
         arg_min_null(stdDate, pos) AS stdDate,
         arg_min_null(grade, pos) AS grade,
         CASE WHEN count(*) = 1 THEN any_value(trafficAmout) ELSE CAST(CAST(list_reduce(list(CASE WHEN regexp_full_match(trim(trafficAmout), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trafficAmout) AS DOUBLE) END ORDER BY pos), lambda a, x: round_even((a + x) / 2, 0)) AS BIGINT) AS VARCHAR) END AS trafficAmout,
         CASE WHEN count(*) = 1 THEN any_value(shareRatio) ELSE CAST(CAST(list_reduce(list(CASE WHEN regexp_full_match(trim(shareRatio), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(shareRatio) AS DOUBLE) END ORDER BY pos), lambda a, x: round_even((a + x) / 2, 0)) AS BIGINT) AS VARCHAR) END AS shareRatio,
         CASE WHEN count(*) = 1 THEN any_value(speed) ELSE CAST(CAST(list_reduce(list(CASE WHEN regexp_full_match(trim(speed), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(speed) AS DOUBLE) END ORDER BY pos), lambda a, x: round_even((a + x) / 2, 0)) AS BIGINT) AS VARCHAR) END AS speed,
         CASE WHEN count(*) = 1 THEN any_value(timeAvg) ELSE CAST(CAST(list_reduce(list(CASE WHEN regexp_full_match(trim(timeAvg), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(timeAvg) AS DOUBLE) END ORDER BY pos), lambda a, x: round_even((a + x) / 2, 0)) AS BIGINT) AS VARCHAR) END AS timeAvg
  FROM vr GROUP BY poll_id, conzoneName),
typed AS (
  SELECT poll_id, conzoneName, first_pos, stdDate, stdHour, routeNo, routeName, updownTypeCode, vdsId, conzoneId, grade,
         CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(trafficAmout), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(trafficAmout), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(trafficAmout), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS INTEGER) AS trafficAmout,
         CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(shareRatio), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(shareRatio), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(shareRatio), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS INTEGER) AS shareRatio,
         CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(speed), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(speed), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(speed), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS INTEGER) AS speed,
         CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(timeAvg), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(timeAvg), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(timeAvg), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS INTEGER) AS timeAvg,
         CASE WHEN regexp_full_match(stdDate || stdHour, '[0-9]{12}') THEN try_strptime(stdDate || stdHour, '%Y%m%d%H%M') AT TIME ZONE 'UTC' END AS event_ts
  FROM merged),
avgs AS (SELECT routeName AS routename, avg(speed) AS avg_speed FROM typed GROUP BY routeName),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY avg_speed DESC NULLS LAST) AS INTEGER) AS ranking1 FROM avgs)
SELECT routename, avg_speed, ranking1,
       CAST(row_number() OVER (ORDER BY avg_speed DESC NULLS LAST, routename ASC NULLS FIRST) AS INTEGER) AS ranking2
FROM ranked WHERE ranking1 <= 5
