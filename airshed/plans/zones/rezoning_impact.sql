WITH present AS ${zone_pm25_levels}, redrawn AS (
    WITH wards AS (SELECT *, file_id || '/' || feature_pos AS ward_id FROM ${load_ward_boundaries} WHERE status = 'ok')
    FROM ${zone_pm25_levels}
)
SELECT zone_name, coalesce(present.n, 0) AS old_n, coalesce(redrawn.n, 0) AS new_n,
       present.avg_pm25 AS old_avg, redrawn.avg_pm25 AS new_avg, present.level AS old_level, redrawn.level AS new_level,
       present.level IS DISTINCT FROM redrawn.level AS level_changed
FROM present FULL JOIN redrawn USING (zone_name)
