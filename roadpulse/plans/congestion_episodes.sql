-- Reference result of congestion_episodes, in DuckDB SQL over the landed tables.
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
mins AS (
  SELECT conzoneName, event_ts,
         max(CASE grade WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 END) AS level
  FROM snaps WHERE conzoneName IS NOT NULL GROUP BY conzoneName, event_ts),
flagged AS (
  SELECT *, coalesce(level >= 2, false) AS degraded,
         coalesce(lag(coalesce(level >= 2, false)) OVER w, false) AS prev_degraded,
         coalesce(epoch(event_ts) - epoch(lag(event_ts) OVER w) <= 300, false) AS within_slot
  FROM mins WINDOW w AS (PARTITION BY conzoneName ORDER BY event_ts)),
numbered AS (
  SELECT *, sum(CAST(degraded AND NOT (prev_degraded AND within_slot) AS INTEGER))
              OVER (PARTITION BY conzoneName ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM flagged)
SELECT conzoneName, min(event_ts) AS episode_start, max(event_ts) AS episode_end, count(*) AS n_minutes,
       count(*) FILTER (WHERE level = 3) AS n_congested,
       CAST((epoch(max(event_ts)) - epoch(min(event_ts))) / 60 AS BIGINT) AS span_minutes
FROM numbered WHERE degraded GROUP BY conzoneName, episode
