WITH history AS ${refreshed_history}
FROM (
    WITH measurements AS (FROM history)
    SELECT 'ingest_measurements' AS report, 'rows_added' AS item, count(*)::DOUBLE AS value
    FROM measurements WHERE is_new
    UNION ALL
    SELECT 'ingest_measurements', 'rows_total', count(*) FROM measurements
    UNION ALL
    SELECT 'pollution_map_markers', 'rows', count(*) FROM ${pollution_map_markers}
    UNION ALL
    SELECT DISTINCT 'pollution_map_zones', zone_name, avg_value FROM ${pollution_map_zones} WHERE zone_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'risk_map', zone_name, risk_score FROM ${risk_map} WHERE zone_name IS NOT NULL
    UNION ALL
    SELECT 'humidity_report', item, value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ${humidity_report}) UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_report', item, value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ${weather_report}) UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
)
