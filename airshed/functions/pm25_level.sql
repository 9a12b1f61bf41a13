-- The risk level of avg_pm25; null without it.
CASE WHEN avg_pm25 / 60 * 100 > 100 THEN 'High'
     WHEN avg_pm25 / 60 * 100 > 50 THEN 'Moderate'
     WHEN avg_pm25 IS NOT NULL THEN 'Low' END
