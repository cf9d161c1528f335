-- Reference result of route_catalog_labels, in DuckDB SQL over the landed tables.
WITH c AS (SELECT * FROM route_catalog)
SELECT CAST(row_number() OVER (ORDER BY routeNo) AS INTEGER) AS position, routeNo, routeName,
       routeNo || '. ' || routeName AS route_label FROM c
