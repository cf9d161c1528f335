-- Reference result of request_route_codes, in DuckDB SQL over the landed tables.
WITH r AS (SELECT request_id, route_label, substr(route_label, 1, 4) AS route_code FROM lookup_requests WHERE route_label IS NOT NULL)
SELECT r.request_id, r.route_code, c.routeNo IS NOT NULL AS in_catalog, c.routeName AS catalog_name,
       coalesce(r.route_label = c.routeNo || '. ' || c.routeName, false) AS label_matches
FROM r LEFT JOIN route_catalog c ON r.route_code = c.routeNo
