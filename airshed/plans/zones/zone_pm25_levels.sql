-- The count, mean and level of the finite PM2.5 readings in every named zone, also in an empty one.
SELECT *, ${pm25_level} AS level
FROM (SELECT wards.zone_name, count(value) AS n, avg(value) AS avg_pm25
      FROM wards LEFT JOIN (FROM ${ward_matches} WHERE pollutant = 'pm25' AND isfinite(value)) USING (ward_id)
      WHERE wards.zone_name IS NOT NULL GROUP BY ALL)
