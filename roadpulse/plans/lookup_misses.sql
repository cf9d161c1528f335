-- Reference result of lookup_misses, in DuckDB SQL over the landed tables.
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
rq AS (SELECT request_id, req_ts, substr(route_label, 1, 4) AS code FROM lookup_requests WHERE route_label IS NOT NULL),
zr_m AS (
  SELECT r.request_id, r.code, max(x.event_ts) AS mm
  FROM rq r JOIN snaps x
    ON x.routeNo = r.code AND x.event_ts BETWEEN date_trunc('minute', r.req_ts) - INTERVAL 10 MINUTE AND date_trunc('minute', r.req_ts)
  GROUP BY r.request_id, r.code),
zr AS (
  SELECT DISTINCT m.request_id, x.conzoneName, m.mm AS event_ts
  FROM zr_m m JOIN snaps x ON x.routeNo = m.code AND x.event_ts = m.mm
  WHERE x.conzoneName IS NOT NULL),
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
mk AS (
  SELECT r.request_id,
         CASE WHEN r.route_label IS NULL THEN 'no_label'
              WHEN NOT EXISTS (SELECT 1 FROM zr WHERE zr.request_id = r.request_id) THEN 'no_data' END AS route_miss,
         CASE WHEN r.phrase IS NULL OR len(regexp_extract_all(lower(r.phrase), '[\p{L}\p{N}]+')) = 0 THEN 'no_phrase'
              WHEN NOT EXISTS (SELECT 1 FROM status st WHERE st.request_id = r.request_id) THEN 'no_match' END AS status_miss
  FROM lookup_requests r)
SELECT * FROM mk WHERE route_miss IS NOT NULL OR status_miss IS NOT NULL
