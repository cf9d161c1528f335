-- Reference result of drop_sentinels, in DuckDB SQL over the landed tables.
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
  WHERE trafficAmout IS DISTINCT FROM '-1' AND shareRatio IS DISTINCT FROM '-1' AND speed IS DISTINCT FROM '-1')
SELECT poll_id, pos, conzoneName, trafficAmout, shareRatio, speed, timeAvg FROM vr
