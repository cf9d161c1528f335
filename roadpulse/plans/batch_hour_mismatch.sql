-- Reference result of batch_hour_mismatch, in DuckDB SQL over the landed tables.
WITH b AS (SELECT * FROM hourly_batch)
SELECT dt, hh, idx, stdDate, stdHour, conzoneName FROM b
WHERE stdDate IS NULL OR stdHour IS NULL OR stdDate <> dt OR substr(stdHour, 1, 2) <> hh
