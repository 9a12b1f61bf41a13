SELECT station_name, predictor, count(*) AS n,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN pow(corr(y, x), 2) END AS r2
FROM ${pm25_pairs} WHERE predictor IN ('temperature', 'humidity', 'wind_speed') GROUP BY ALL
