WITH logged AS (
    SELECT * FROM stations WHERE station_name IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY station_name)
), offer AS (
    SELECT * FROM ${listing_entries} WHERE station_name IS NOT NULL AND in_box
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY fetched_at DESC, poll_id DESC, loc_pos DESC) = 1
)
SELECT station_name, coalesce(offer.lat, logged.lat) AS lat, coalesce(offer.lon, logged.lon) AS lon,
       CASE WHEN logged.id IS NULL THEN 'inserted'
            WHEN offer.poll_id IS NULL THEN 'unlisted'
            WHEN offer.lat = logged.lat AND offer.lon = logged.lon THEN 'unchanged'
            ELSE 'moved' END AS action
FROM logged FULL JOIN offer USING (station_name)
