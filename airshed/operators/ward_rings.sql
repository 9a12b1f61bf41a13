-- Every ring of every ward. Ring 1 of a polygon is its outline.
SELECT ward_id, zone_name, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
FROM (SELECT *, generate_subscripts(polygons, 1) AS polygon_no, unnest(polygons) AS polygon FROM wards)
