WITH rings AS (
    SELECT ward_id, polygon_no, ring_no, abs(sum((x2 - x1) * (y1 + y2))) / 2 AS area, min(y1) AS low, max(y1) AS high
    FROM ${ring_edges} GROUP BY ALL
), areas AS (
    SELECT ward_id, sum(CASE ring_no WHEN 1 THEN area ELSE -area END) * pow(111.195, 2)
                    * cos(radians((min(low) + max(high)) / 2)) AS area_km2
    FROM rings GROUP BY ALL
), counted AS (
    SELECT ward_id, count(*) AS readings, count(DISTINCT station_name) AS named
    FROM ${ward_matches} WHERE pollutant = 'pm25' AND isfinite(value) GROUP BY ALL
)
SELECT ward_id, zone_name, area_km2, coalesce(readings, 0) AS n_readings, coalesce(named, 0) AS n_stations,
       n_stations / nullif(area_km2, 0) AS stations_per_km2
FROM wards LEFT JOIN areas USING (ward_id) LEFT JOIN counted USING (ward_id)
