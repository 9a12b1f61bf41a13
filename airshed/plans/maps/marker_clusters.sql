SELECT zoom::INT AS zoom,
       floor(256 * pow(2, zoom) * (geom.x + 180) / 360 / 80)::BIGINT AS cell_x,
       floor(256 * pow(2, zoom) * (1 - ln(tan(radians(geom.y)) + 1 / cos(radians(geom.y))) / pi()) / 2 / 80)::BIGINT
           AS cell_y,
       count(*) AS n_markers, avg(geom.y) AS lat, avg(geom.x) AS lon
FROM (SELECT *, unnest(range(19)) AS zoom FROM measurements WHERE pollutant = 'pm25')
WHERE geom.x BETWEEN -180 AND 180 AND geom.y BETWEEN -85 AND 85
GROUP BY ALL
