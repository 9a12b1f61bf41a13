WITH RECURSIVE placements AS (
    SELECT station_name, lon, lat, nullif(trim(lower(nfc_normalize(station_name)), ' '), '') AS plain_name,
           count(*) AS n_readings, min(id) AS first_id
    FROM ${city_readings} WHERE station_name IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT measured_at) >= 6
), links AS (
    SELECT a.first_id AS one, b.first_id AS other
    FROM placements AS a JOIN placements AS b ON a.plain_name = b.plain_name OR ${great_circle_km} <= 0.025
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT station_name, lon, lat, n_readings, min(other) AS identity_id, count(*) AS n_placements
FROM placements JOIN reached ON one = first_id GROUP BY ALL
