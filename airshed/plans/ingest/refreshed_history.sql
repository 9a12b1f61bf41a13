-- The stored measurements together with the newly ingested ones.
SELECT *, false AS is_new FROM measurements
UNION ALL
SELECT id, station_name, pollutant, value, unit, measured_at, {'x': lon, 'y': lat, 'srid': 4326}, true
FROM ${ingest_measurements}
