SELECT id, rule, station_name, pollutant, value
FROM (
    SELECT *, unnest([
        CASE WHEN coalesce(trim(station_name, ' '), '') = '' THEN 'no_station' END,
        CASE WHEN measured_at IS NULL THEN 'no_time' END,
        CASE WHEN coalesce(pollutant, '') NOT IN ('pm25', 'no2', 'temperature', 'humidity', 'wind_speed', 'pressure')
             THEN 'unknown_parameter' END,
        CASE WHEN isfinite(value) IS NOT TRUE THEN 'no_value' END,
        CASE WHEN unit IS NULL THEN 'no_unit' END,
        CASE WHEN isfinite(value) AND (value < 0 AND pollutant IN ('pm25', 'no2', 'humidity', 'wind_speed', 'pressure')
                                       OR value > 100 AND pollutant = 'humidity') THEN 'out_of_range' END,
        CASE WHEN (isfinite(geom.x) AND isfinite(geom.y)) IS NOT TRUE THEN 'no_position'
             WHEN geom.x NOT BETWEEN 80.1 AND 80.35 OR geom.y NOT BETWEEN 12.8 AND 13.2 THEN 'outside_box' END
    ]) AS rule
    FROM measurements
)
WHERE rule IS NOT NULL
