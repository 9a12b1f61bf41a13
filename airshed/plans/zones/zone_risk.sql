SELECT zone_name, avg_pm25, avg_wind, avg_pm25 / 60 * 100 AS risk_score, level, color, advice
FROM (SELECT zone_name, avg(value) FILTER (pollutant = 'pm25' AND isfinite(value)) AS avg_pm25,
             avg(value) FILTER (pollutant = 'wind_speed' AND isfinite(value)) AS avg_wind
      FROM ${ward_matches} GROUP BY ALL)
JOIN (VALUES ('High', '#d73027', 'Wear N95 masks; limit outdoor exercise.'),
             ('Moderate', '#fee08b', 'Sensitive groups should reduce heavy exertion.'),
             ('Low', '#1a9850', 'Air quality is good. Enjoy outdoor activities.')) AS ratings (level, color, advice)
  ON level = coalesce(${pm25_level}, 'Low')
