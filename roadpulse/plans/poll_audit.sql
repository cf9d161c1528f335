-- Reference result of poll_audit, in DuckDB SQL over the landed tables.
WITH g AS (SELECT poll_id, count(*) AS landings, any_value(polled_at) AS polled_at, any_value(body) AS body FROM feed_polls GROUP BY poll_id),
a AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND body->>'code' = 'SUCCESS' END, false) AS ok FROM g)
SELECT poll_id, strftime(polled_at AT TIME ZONE 'UTC', '%Y/%m/%d %H:%M:%S') AS polled_label,
       CASE WHEN ok THEN 'SUCCESS' ELSE 'ERROR' END AS status,
       CAST(CASE WHEN ok THEN coalesce(json_array_length(body, '$.list'), 0) ELSE 0 END AS INTEGER) AS n_readings,
       landings
FROM a
