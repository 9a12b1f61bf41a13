WITH positions AS (
    SELECT geom.x AS lon, geom.y AS lat, count(*) AS n_readings
    FROM measurements ANTI JOIN ${ward_matches} USING (id)
    WHERE isfinite(geom.x) AND isfinite(geom.y) GROUP BY ALL
), projected AS (
    SELECT *, least(greatest(((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
                             / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0), 0), 1) AS along
    FROM positions JOIN ${ring_edges} ON isfinite(x1 + y1 + x2 + y2)
), distances AS (
    SELECT lon, lat, ward_id, zone_name,
           min(sqrt(pow(x1 + along * (x2 - x1) - lon, 2) + pow(y1 + along * (y2 - y1) - lat, 2))) AS distance
    FROM projected GROUP BY ALL
), closest AS (
    SELECT lon, lat, min(ward_id) AS nearest_ward_id, first(zone_name ORDER BY ward_id) AS zone_name,
           CASE WHEN min(distance) < 1e-9 THEN 0 ELSE min(distance) END AS distance_deg
    FROM (FROM distances QUALIFY distance <= min(distance) OVER (PARTITION BY lon, lat) + 1e-9)
    GROUP BY ALL
)
SELECT * FROM positions LEFT JOIN closest USING (lon, lat)
