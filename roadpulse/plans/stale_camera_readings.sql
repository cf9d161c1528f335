-- Reference result of stale_camera_readings, in DuckDB SQL over the landed tables.
WITH p AS (SELECT DISTINCT ON (poll_id) poll_id, polled_at, body FROM feed_polls),
env AS (
  SELECT poll_id, polled_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parsed
  FROM p),
succ AS (SELECT * FROM env WHERE parsed AND body->>'code' = 'SUCCESS'),
lst AS (
  SELECT poll_id, polled_at, unnest(l) AS j
  FROM (SELECT poll_id, polled_at, json_extract(body, '$.list[*]') AS l FROM succ)),
rd AS (
  SELECT j->>'routeNo' AS routeNo,
         CASE WHEN regexp_full_match((j->>'stdDate') || (j->>'stdHour'), '[0-9]{12}')
              THEN epoch(try_strptime((j->>'stdDate') || (j->>'stdHour'), '%Y%m%d%H%M')) END AS ts,
         floor(epoch(polled_at)) - floor(epoch(polled_at)) % 300 AS slot
  FROM lst),
g AS (
  SELECT routeNo, count(*) AS n_readings,
         count(*) FILTER (WHERE ts = slot) AS n_current,
         count(*) FILTER (WHERE ts < slot) AS n_stale,
         count(*) FILTER (WHERE ts > slot) AS n_ahead,
         count(*) FILTER (WHERE ts IS NULL) AS n_unreadable,
         CAST(max(CASE WHEN ts < slot THEN (slot - ts) / 60 END) AS BIGINT) AS max_lag_minutes
  FROM rd GROUP BY routeNo)
SELECT *, n_stale / n_readings AS stale_share FROM g
