WITH zones AS (
    SELECT zone_name, avg(value) FILTER (isfinite(value)) AS avg_value
    FROM ${ward_matches} WHERE pollutant = 'pm25' AND zone_name IS NOT NULL GROUP BY ALL
), spanned AS (
    SELECT *, min(avg_value) OVER () AS low, max(avg_value) OVER () AS high FROM zones
)
SELECT ward_id, wards.zone_name, avg_value,
       CASE WHEN avg_value = low AND low = high THEN 3
            WHEN avg_value = high THEN 5
            ELSE floor(6 * (avg_value - low) / (high - low))::INT END AS color_class,
       CASE WHEN spanned.zone_name IS NULL THEN 'No Data'
            ELSE coalesce(printf('%.2f', avg_value), 'nan') || ' µg/m³' END AS current_pm25
FROM wards LEFT JOIN spanned ON wards.zone_name = spanned.zone_name
