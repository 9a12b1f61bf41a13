WITH hourly AS (
    SELECT station_name, day, pollutant, hour, avg(std_value) AS mean
    FROM ${series_readings} JOIN (SELECT id, std_value FROM ${normalize_units}) USING (id)
    WHERE pollutant IN ('pm25', 'no2') AND std_value >= 0 GROUP BY ALL
), daily AS (
    SELECT station_name, day, pollutant, CASE WHEN count(*) >= 16 THEN avg(mean) END AS mean FROM hourly GROUP BY ALL
), bands (name, low, high, index_low, index_high) AS (
    VALUES ('pm25', 0, 30, 0, 50), ('pm25', 30, 60, 50, 100), ('pm25', 60, 90, 100, 200),
           ('pm25', 90, 120, 200, 300), ('pm25', 120, 250, 300, 400),
           ('no2', 0, 40, 0, 50), ('no2', 40, 80, 50, 100), ('no2', 80, 180, 100, 200),
           ('no2', 180, 280, 200, 300), ('no2', 280, 400, 300, 400)
), indexed AS (
    SELECT *, index_low + (mean - low) * (index_high - index_low) / (high - low) AS points
    FROM daily LEFT JOIN bands ON name = pollutant AND mean >= low AND (mean < high OR index_high = 400)
)
SELECT *, CASE aqi WHEN pm25_index THEN 'pm25' WHEN no2_index THEN 'no2' END AS pollutant,
       CASE WHEN aqi > 400 THEN 'Severe' WHEN aqi > 300 THEN 'Very Poor' WHEN aqi > 200 THEN 'Poor'
            WHEN aqi > 100 THEN 'Moderate' WHEN aqi > 50 THEN 'Satisfactory' WHEN aqi >= 0 THEN 'Good' END AS category
FROM (SELECT station_name, day, max(points) FILTER (pollutant = 'pm25') AS pm25_index,
             max(points) FILTER (pollutant = 'no2') AS no2_index, max(points) AS aqi
      FROM indexed GROUP BY ALL)
