WITH zones AS (
    SELECT *, min(risk_score) OVER () AS low, max(risk_score) OVER () AS high,
           level || ' (' || coalesce(printf('%.1f', risk_score), 'nan') || '%)' AS risk_text,
           coalesce(printf('%.1f', avg_pm25), 'nan') || ' µg/m³' AS pm25_text,
           CASE WHEN avg_wind != 0 THEN printf('%.1f m/s', avg_wind) ELSE 'No Data' END AS wind_label
    FROM ${zone_risk} WHERE zone_name IS NOT NULL
)
SELECT ward_id, zone_name, avg_pm25, avg_wind, risk_score, level,
       CASE WHEN risk_score = low AND low = high THEN 3
            WHEN risk_score = high THEN 5
            ELSE floor(6 * (risk_score - low) / (high - low))::INT END AS color_class,
       coalesce(risk_text, 'Unknown (No Sensors)') AS risk_label, coalesce(pm25_text, 'N/A') AS pm25_label, wind_label,
       coalesce(advice, 'Monitor installation recommended.') AS action
FROM wards LEFT JOIN zones USING (zone_name)
