SELECT response_id, pos, poll_id, location_id, sensor_id, value, measured_at,
       CASE WHEN poll_id IN ${rejected_polls} THEN 'poll_rejected'
            WHEN in_box IS NULL THEN 'unlisted_location'
            WHEN NOT in_box THEN 'outside_box'
            WHEN sensor.fetched_at IS NULL THEN 'unknown_sensor'
            WHEN pollutant IN ('pm25', 'no2', 'temperature', 'humidity', 'wind_speed', 'pressure') THEN 'kept'
            ELSE 'other_parameter' END AS outcome
FROM ${response_entries}
LEFT JOIN (SELECT * FROM ${listing_entries} WHERE counts) USING (poll_id, location_id)
LEFT JOIN ${listed_sensors} AS sensor USING (poll_id, location_id, sensor_id)
