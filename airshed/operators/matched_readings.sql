-- The readings of listed sensors that lie in the city box and measure a wanted parameter.
SELECT response_id, pos, poll_id, station_name, pollutant, value, unit, measured_at, lon, lat
FROM ${response_entries}
JOIN ${listing_entries} USING (poll_id, location_id)
JOIN ${listed_sensors} USING (poll_id, location_id, sensor_id)
WHERE counts AND in_box AND pollutant IN ('pm25', 'no2', 'temperature', 'humidity', 'wind_speed', 'pressure')
