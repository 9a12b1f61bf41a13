WITH observed AS ${series_hours}
SELECT station_name, pollutant, hour AS hour_start, mean AS value, n AS n_readings, false AS is_filled FROM observed
UNION ALL
SELECT station_name, pollutant, hour + to_hours(step), (mean * (gap + 1 - step) + next_mean * step) / (gap + 1), 0, true
FROM (SELECT *, unnest(range(1, gap + 1)) AS step FROM observed WHERE gap BETWEEN 1 AND 6)
