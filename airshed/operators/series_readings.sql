-- The finite readings that have a station, a parameter and a time.
SELECT *, measured_at::DATE AS day, date_trunc('hour', measured_at) AS hour FROM measurements
WHERE isfinite(value) AND station_name IS NOT NULL AND pollutant IS NOT NULL AND measured_at IS NOT NULL
