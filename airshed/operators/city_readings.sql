-- The measurements inside the city box.
SELECT *, geom.x AS lon, geom.y AS lat, measured_at::DATE AS day FROM measurements
WHERE geom.x BETWEEN 80.1 AND 80.35 AND geom.y BETWEEN 12.8 AND 13.2
