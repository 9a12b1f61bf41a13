WITH shown AS (
    SELECT 'pollution_map_zones' AS layer, 'Average PM2.5 (µg/m³)' AS caption, zone_name, avg_value AS value, color_class
    FROM ${pollution_map_zones}
    UNION ALL
    SELECT 'risk_map', 'Health Risk Score (Based on Indian AQI Standards)', zone_name, risk_score, color_class
    FROM ${risk_map}
), classes AS (
    SELECT layer, caption, unnest(range(6))::INT AS color_class, least - (least = most)::INT / 2 AS low,
           most + (least = most)::INT / 2 AS high
    FROM (SELECT layer, caption, min(value) AS least, max(value) AS most FROM shown WHERE value IS NOT NULL GROUP BY ALL)
)
SELECT layer, color_class, caption, low + color_class * (high - low) / 6 AS lower_edge,
       low + (color_class + 1) * (high - low) / 6 AS upper_edge,
       count(value) AS n_wards, count(DISTINCT zone_name) AS n_zones
FROM classes LEFT JOIN shown USING (layer, caption, color_class) GROUP BY ALL
