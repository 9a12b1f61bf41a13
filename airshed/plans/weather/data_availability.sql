WITH in_wards AS ${ward_matches}, wide AS ${wide_readings}
SELECT 'risk_map' AS report, count(*) AS n_inputs, count(*) > 0 AS ready FROM in_wards
UNION ALL
SELECT 'pollution_map', count(*), count(*) > 0 FROM in_wards WHERE pollutant = 'pm25'
UNION ALL
SELECT 'humidity_fit', count(pm25 + humidity), least(count(pm25), count(humidity)) > 0 FROM wide
UNION ALL
SELECT 'temperature_fit', count(pm25 + temperature), least(count(pm25), count(temperature)) > 0 FROM wide
UNION ALL
SELECT 'wind_scatter', count(pm25 + wind_speed), least(count(pm25), count(wind_speed)) > 0 FROM wide
UNION ALL
SELECT 'summary', count(pm25 + no2 + temperature + wind_speed),
       least(count(pm25), count(no2), count(temperature), count(wind_speed)) > 0
FROM wide
