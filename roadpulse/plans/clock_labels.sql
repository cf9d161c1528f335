-- Reference result of clock_labels, in DuckDB SQL over the landed tables.
WITH h AS (SELECT DISTINCT stdHour FROM hourly_batch WHERE stdHour IS NOT NULL)
SELECT stdHour, substr(stdHour, 1, 2) || '시 ' || substr(stdHour, 3) || '분' AS clock_label FROM h
