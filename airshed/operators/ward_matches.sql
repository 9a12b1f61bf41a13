-- Each measurement once per ward that strictly contains it.
WITH positions AS (
    SELECT DISTINCT geom.x AS x, geom.y AS y FROM measurements WHERE isfinite(geom.x) AND isfinite(geom.y)
), level_with AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM positions JOIN ${ring_edges} ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
), by_ring AS (
    SELECT x, y, ward_id, zone_name, polygon_no, ring_no,
           count(*) FILTER ((y1 > y) != (y2 > y) AND side * (y2 - y1) > 0) & 1 = 1 AS inside,
           bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge
    FROM level_with GROUP BY ALL
), by_polygon AS (
    SELECT x, y, ward_id, zone_name, polygon_no,
           bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1) AS inside,
           bool_or(on_edge) AS on_edge
    FROM by_ring GROUP BY ALL
), by_ward AS (
    SELECT x, y, ward_id, zone_name FROM by_polygon
    GROUP BY x, y, ward_id, zone_name HAVING bool_or(inside) AND NOT bool_or(on_edge)
)
SELECT measurements.*, ward_id, zone_name FROM measurements JOIN by_ward ON geom.x = x AND geom.y = y
