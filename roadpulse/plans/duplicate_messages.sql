-- Reference result of duplicate_messages, in DuckDB SQL over the landed tables.
WITH x AS (
  SELECT msg_offset, min(msg_offset) OVER (PARTITION BY value) AS first_offset,
         CAST(row_number() OVER (PARTITION BY value ORDER BY msg_offset) - 1 AS INTEGER) AS copy_no
  FROM traffic_messages WHERE value IS NOT NULL)
SELECT * FROM x WHERE copy_no > 0
