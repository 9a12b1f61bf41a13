SELECT *, lag(level) OVER (PARTITION BY zone_name ORDER BY hour_start) AS previous_level
FROM (SELECT *, ${pm25_level} AS level FROM ${zone_hours})
QUALIFY level IS DISTINCT FROM previous_level
