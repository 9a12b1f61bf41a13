-- The line of PM2.5 on each charted parameter, all stations pooled.
SELECT predictor, count(x) AS n,
       CASE WHEN round(max(x) - min(x), 10) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN round(max(x) - min(x), 10) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN round(max(x) - min(x), 10) > 0 AND round(max(y) - min(y), 10) > 0 THEN pow(corr(y, x), 2) END AS r2,
       min(x) AS x_min, max(x) AS x_max
FROM (VALUES ('humidity'), ('temperature')) AS charted (predictor) LEFT JOIN ${pm25_pairs} USING (predictor)
GROUP BY predictor
