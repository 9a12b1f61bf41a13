SELECT CASE grouping(zone_name, ward_id) WHEN 0 THEN 'ward' WHEN 1 THEN 'zone' ELSE 'city' END AS area_level,
       zone_name, ward_id, pollutant, count(*) AS n_readings, count(DISTINCT station_name) AS n_stations,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM ${ward_matches} WHERE isfinite(value) AND pollutant IS NOT NULL
GROUP BY pollutant, ROLLUP (zone_name, ward_id)
