SELECT id, pollutant, value, unit,
       CASE WHEN NOT isfinite(value) THEN NULL
            WHEN replace(spelling, 'ug/m3', 'µg/m³') = std_unit THEN value
            WHEN pollutant = 'no2' AND spelling = 'ppb' THEN value * 1.88
            WHEN pollutant = 'no2' AND spelling = 'ppm' THEN value * 1880
            WHEN pollutant = 'temperature' AND spelling = 'f' THEN (value - 32) / 1.8
            WHEN pollutant = 'wind_speed' AND spelling = 'km/h' THEN value / 3.6
            WHEN pollutant = 'pressure' AND spelling = 'pa' THEN value / 100 END AS std_value,
       std_unit
FROM (SELECT *, translate(trim(unit, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
      FROM measurements)
JOIN (VALUES ('pm25', 'µg/m³'), ('no2', 'µg/m³'), ('temperature', 'c'), ('humidity', '%'), ('wind_speed', 'm/s'),
             ('pressure', 'hpa')) AS standards (pollutant, std_unit) USING (pollutant)
