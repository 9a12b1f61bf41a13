SELECT counted.zone_name, n_readings, avg_pm25, avg_wind, risk_score, level
FROM (SELECT zone_name, count(*) AS n_readings FROM ${ward_matches} GROUP BY ALL) AS counted
JOIN ${zone_risk} AS rated ON counted.zone_name IS NOT DISTINCT FROM rated.zone_name
