WITH files AS (
    SELECT file_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.features[*]') AS features
    FROM boundary_files
), parsed AS (
    SELECT file_id, feature_pos, feature->>'$.properties."Zone Name"' AS zone_name,
           feature->>'$.properties.Zone_No' AS zone_no, feature->>'$.geometry.type' AS geometry_type,
           (feature->>'geometry') IS NULL AS lacks_geometry,
           CASE geometry_type
                WHEN 'Polygon' THEN [try_cast(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
                ELSE try_cast(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][]) END AS given
    FROM (SELECT file_id, (generate_subscripts(features, 1) - 1)::INT AS feature_pos, unnest(features) AS feature
          FROM files)
)
SELECT file_id, feature_pos, zone_name, zone_no, geometry_type,
       CASE WHEN lacks_geometry THEN 'no_geometry'
            WHEN coalesce(geometry_type, '') NOT IN ('Polygon', 'MultiPolygon') THEN 'unsupported_type'
            WHEN list_bool_and([coalesce(len(ring) >= 4 AND ring[1][:2] = ring[-1][:2]
                                         AND list_count([v[1] + v[2] FOR v IN ring]) = len(ring), false)
                                FOR ring IN flatten(given)]) THEN 'ok'
            ELSE 'bad_ring' END AS status,
       CASE WHEN status = 'ok' THEN [[[v[:2] FOR v IN ring] FOR ring IN polygon] FOR polygon IN given] END AS polygons
FROM parsed
