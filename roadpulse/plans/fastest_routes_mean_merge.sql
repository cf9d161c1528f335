-- Reference result of fastest_routes_mean_merge, in DuckDB SQL over the landed tables.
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
meaned AS (
  SELECT poll_id, conzoneName, CAST(min(pos) AS INTEGER) AS first_pos, CAST(count(*) AS INTEGER) AS n_cameras,
         arg_min_null(routeName, pos) AS routeName,
         CAST(round_even(CAST(sum(CASE WHEN regexp_full_match(trim(trafficAmout), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(trafficAmout) AS DOUBLE) AS DECIMAL(38,10)) END) AS DOUBLE) / nullif(count(CASE WHEN regexp_full_match(trim(trafficAmout), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(trafficAmout) AS DOUBLE) AS DECIMAL(38,10)) END), 0), 0) AS DOUBLE) AS trafficAmout,
         CAST(round_even(CAST(sum(CASE WHEN regexp_full_match(trim(shareRatio), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(shareRatio) AS DOUBLE) AS DECIMAL(38,10)) END) AS DOUBLE) / nullif(count(CASE WHEN regexp_full_match(trim(shareRatio), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(shareRatio) AS DOUBLE) AS DECIMAL(38,10)) END), 0), 0) AS DOUBLE) AS shareRatio,
         CAST(round_even(CAST(sum(CASE WHEN regexp_full_match(trim(speed), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(speed) AS DOUBLE) AS DECIMAL(38,10)) END) AS DOUBLE) / nullif(count(CASE WHEN regexp_full_match(trim(speed), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(speed) AS DOUBLE) AS DECIMAL(38,10)) END), 0), 0) AS DOUBLE) AS speed,
         CAST(round_even(CAST(sum(CASE WHEN regexp_full_match(trim(timeAvg), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(timeAvg) AS DOUBLE) AS DECIMAL(38,10)) END) AS DOUBLE) / nullif(count(CASE WHEN regexp_full_match(trim(timeAvg), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(timeAvg) AS DOUBLE) AS DECIMAL(38,10)) END), 0), 0) AS DOUBLE) AS timeAvg
  FROM vr GROUP BY poll_id, conzoneName),
avgs AS (SELECT routeName AS routename, avg(speed) AS avg_speed FROM meaned GROUP BY routeName),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY avg_speed DESC NULLS LAST) AS INTEGER) AS ranking1 FROM avgs)
SELECT routename, avg_speed, ranking1,
       CAST(row_number() OVER (ORDER BY avg_speed DESC NULLS LAST, routename ASC NULLS FIRST) AS INTEGER) AS ranking2
FROM ranked WHERE ranking1 <= 5
