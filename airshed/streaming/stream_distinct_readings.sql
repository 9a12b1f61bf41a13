SELECT DISTINCT station_name, pollutant, measured_at, value, unit FROM measurements
WHERE station_name IS NOT NULL AND pollutant IS NOT NULL AND measured_at IS NOT NULL
