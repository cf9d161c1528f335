-- Reference result of lookback_minutes, in DuckDB SQL over the landed tables.
WITH k AS (SELECT CAST(unnest(range(11)) AS INTEGER) AS k)
SELECT r.request_id, k.k,
       date_trunc('minute', r.req_ts) - k.k * INTERVAL 1 MINUTE AS minute,
       strftime((date_trunc('minute', r.req_ts) - k.k * INTERVAL 1 MINUTE) AT TIME ZONE 'UTC', '%H%M') AS minute_key
FROM lookup_requests r, k
