WITH parallels AS (
    SELECT ward_id, polygon_no, spacing, south + (unnest(range(16)) + 0.5::DOUBLE) * spacing AS lat
    FROM (SELECT ward_id, polygon_no, min(y1) AS south, (max(y1) - min(y1)) / 16 AS spacing
          FROM ${ring_edges} GROUP BY ALL)
), stretches AS (
    SELECT ward_id, lat, spacing, x1 + (x2 - x1) * (lat - y1) / (y2 - y1) AS west, lead(west) OVER eastwards - west AS length
    FROM parallels JOIN ${ring_edges} USING (ward_id, polygon_no) WHERE (y1 > lat) != (y2 > lat)
    WINDOW eastwards AS (PARTITION BY ward_id, polygon_no, lat ORDER BY west)
    QUALIFY row_number() OVER eastwards & 1 = 1
), samples AS (
    SELECT row_number() OVER () AS sample_no, ward_id, length / 8 * spacing AS area,
           least(greatest((west + (point + 0.5::DOUBLE) * length / 8 - 80.105) / 0.01, 0), 24) AS x,
           least(greatest((lat - 12.805) / 0.01, 0), 39) AS y
    FROM stretches, range(8) AS points (point) WHERE length > 0
), corners AS (
    SELECT samples.*, least(floor(x), 23)::INT + east AS grid_x, least(floor(y), 38)::INT + north AS grid_y
    FROM samples, (VALUES (0, 0), (1, 0), (0, 1), (1, 1)) AS steps (east, north)
), surface AS MATERIALIZED ${pm25_surface}, read AS (
    SELECT sample_no, ward_id, area, day, min(nearest_km) AS nearest_km,
           sum(pm25 * (1 - abs(x - grid_x)) * (1 - abs(y - grid_y))) AS pm25
    FROM corners JOIN surface USING (grid_x, grid_y) GROUP BY ALL
)
SELECT *, avg_pm25 / 60 * 100 AS risk_score, ${pm25_level} AS level
FROM (SELECT ward_id, zone_name, day, count(area) AS n_points, round(sum(area * pm25) / sum(area), 9) AS avg_pm25,
             sum(area * (pm25 > 60 + 1e-9)::INT) / sum(area) AS share_over, min(nearest_km) AS nearest_km
      FROM (SELECT ward_id, zone_name, day FROM wards, (SELECT DISTINCT day FROM surface))
      LEFT JOIN read USING (ward_id, day) GROUP BY ALL)
