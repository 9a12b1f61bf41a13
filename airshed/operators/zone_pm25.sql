-- The plausible PM2.5 readings with a time, once per containing ward that has a zone.
SELECT * FROM ${ward_matches}
WHERE pollutant = 'pm25' AND isfinite(value) AND value >= 0 AND measured_at IS NOT NULL AND zone_name IS NOT NULL
