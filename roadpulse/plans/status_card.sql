-- Reference result of status_card, in DuckDB SQL over the landed tables.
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
snaps AS (SELECT * FROM s WHERE ts IS NOT NULL),
names AS (
  SELECT conzoneName, regexp_extract_all(lower(conzoneName), '[\p{L}\p{N}]+') AS tokens, CAST(len(regexp_extract_all(lower(conzoneName), '[\p{L}\p{N}]+')) AS INTEGER) AS n_tokens
  FROM (SELECT DISTINCT conzoneName FROM snaps WHERE conzoneName IS NOT NULL)),
rt AS (
  SELECT request_id, req_ts, phrase, regexp_extract_all(lower(phrase), '[\p{L}\p{N}]+') AS p FROM lookup_requests WHERE len(regexp_extract_all(lower(phrase), '[\p{L}\p{N}]+')) > 0),
pairs AS (
  SELECT rt.request_id, rt.req_ts, rt.phrase, n.conzoneName, n.n_tokens
  FROM rt JOIN names n ON contains((' ' || array_to_string(n.tokens, ' ') || ' '), (' ' || array_to_string(rt.p, ' ') || ' '))),
status AS (
  SELECT p.request_id, p.req_ts, p.phrase, x.msg_offset, x.conzoneName, x.event_ts, x.stdHour, x.routeNo,
         x.speed, x.timeAvg, x.trafficAmout, x.shareRatio
  FROM pairs p JOIN snaps x
    ON x.conzoneName = p.conzoneName
   AND x.event_ts BETWEEN date_trunc('minute', p.req_ts) - INTERVAL 10 MINUTE AND date_trunc('minute', p.req_ts)
  QUALIFY row_number() OVER (PARTITION BY p.request_id ORDER BY x.event_ts DESC, p.n_tokens, x.conzoneName, x.msg_offset) = 1),
c AS (SELECT *, CAST(TRY_CAST(CASE WHEN regexp_full_match(trim(timeAvg), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN (CASE WHEN starts_with(trim(timeAvg), '-') THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim(timeAvg), '^[+-]?([0-9]*)', 1), ''), '0') END AS INTEGER) AS BIGINT) AS tm,
  regexp_full_match(trim(timeAvg), '[+-]?[0-9]+') AS whole FROM status)
SELECT request_id,
       strftime(req_ts AT TIME ZONE 'UTC', '%H') || '시 ' || strftime(req_ts AT TIME ZONE 'UTC', '%M') || '분' AS reqTimeValue,
       substr(stdHour, 1, 2) || '시 ' || substr(stdHour, 3) || '분' AS stdHourValue,
       phrase AS conzoneNameValue,
       speed || 'Km/h' AS speedValue,
       CASE WHEN whole THEN CASE WHEN tm < 60 THEN tm || '분' ELSE (CASE WHEN tm // 1440 = 0 THEN '' WHEN tm // 1440 = 1 THEN '1 day, ' ELSE (tm // 1440) || ' days, ' END) || ((tm % 1440) // 60) || '시간 ' || lpad(CAST(tm % 60 AS VARCHAR), 2, '0') || '분' END END AS timeAvgValue,
       trafficAmout AS trafficAmoutValue,
       shareRatio || '%' AS shareRatioValue
FROM c
