-- Reference result of committed_hours, in DuckDB SQL over the landed tables.
WITH last AS (SELECT dt, hh, count(*) AS n_commits, max(committed_at) AS committed_at FROM hour_ledger GROUP BY dt, hh),
h AS (SELECT DISTINCT dt, hh FROM hourly_batch)
SELECT h.dt, h.hh, l.n_commits, l.committed_at AS last_commit FROM h JOIN last l ON h.dt = l.dt AND h.hh = l.hh
