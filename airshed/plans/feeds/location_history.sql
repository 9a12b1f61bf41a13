WITH observations AS (
    SELECT *, (station_name, lon, lat) IS DISTINCT FROM lag((station_name, lon, lat)) OVER polls AS changed
    FROM ${listing_entries} WHERE counts
    WINDOW polls AS (PARTITION BY location_id ORDER BY fetched_at, poll_id)
), versions AS (
    SELECT location_id, version_no, station_name, lon, lat, count(*) AS n_polls, min(fetched_at) AS valid_from
    FROM (SELECT *, (count_if(changed) OVER (PARTITION BY location_id ORDER BY fetched_at, poll_id))::INT AS version_no
          FROM observations)
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY location_id ORDER BY version_no) AS valid_to FROM versions
