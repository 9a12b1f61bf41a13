-- Each moment's PM2.5 as y, with each of its parameters as x.
SELECT station_name, measured_at, other.pollutant AS predictor, other.value AS x, pm25.value AS y
FROM ${moment_values} AS other JOIN ${moment_values} AS pm25 USING (station_name, measured_at)
WHERE pm25.pollutant = 'pm25'
