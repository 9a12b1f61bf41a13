-- The sensor entries that count: the last one with a given id, in the location entry that counts.
SELECT poll_id, fetched_at, location_id, (sensor->>'id')::BIGINT AS sensor_id,
       sensor->>'$.parameter.name' AS pollutant, sensor->>'$.parameter.units' AS unit
FROM (SELECT *, generate_subscripts(sensors, 1) AS sensor_pos, unnest(sensors) AS sensor
      FROM ${listing_entries} WHERE counts)
WHERE (sensor->>'id') IS NOT NULL
QUALIFY sensor_pos = max(sensor_pos) OVER (PARTITION BY poll_id, location_id, sensor->>'id')
