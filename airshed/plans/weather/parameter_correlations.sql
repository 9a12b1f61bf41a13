WITH parameters AS (
    SELECT unnest(['pm25', 'no2', 'temperature', 'humidity', 'wind_speed', 'pressure']) AS name
), paired AS (
    SELECT a.pollutant AS parameter_a, b.pollutant AS parameter_b, round(a.value, 9) AS x, round(b.value, 9) AS y
    FROM ${moment_values} AS a JOIN ${moment_values} AS b USING (station_name, measured_at)
    WHERE a.pollutant < b.pollutant
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM paired
    WINDOW by_x AS (PARTITION BY parameter_a, parameter_b ORDER BY x),
           by_y AS (PARTITION BY parameter_a, parameter_b ORDER BY y)
)
SELECT parameter_a, parameter_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM (SELECT a.name AS parameter_a, b.name AS parameter_b FROM parameters AS a JOIN parameters AS b ON a.name < b.name)
LEFT JOIN ranked USING (parameter_a, parameter_b)
GROUP BY ALL
