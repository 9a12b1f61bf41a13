-- The plausible PM2.5 readings that have a station and a time.
SELECT * FROM ${series_readings} WHERE pollutant = 'pm25' AND value >= 0
