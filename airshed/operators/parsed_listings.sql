-- Each listing once, with its state and, if that is ok, its entries.
SELECT poll_id, fetched_at, http_status,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(doc, '$.results'), 'NULL') = 'NULL' THEN 'error'
            WHEN json_type(doc, '$.results') = 'ARRAY'
             AND list_has_all(['NULL', 'ARRAY'], json_type(doc, '$.results[*].sensors'))
             AND list_has_all(['NULL', 'OBJECT'],
                              json_type(doc, '$.results[*]')
                              || json_type(doc, '$.results[*].coordinates')
                              || json_type(doc, '$.results[*].sensors[*]')
                              || json_type(doc, '$.results[*].sensors[*].parameter'))
             AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'],
                              json_type(doc, '$.results[*].id') || json_type(doc, '$.results[*].sensors[*].id'))
             AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                              json_type(doc, '$.results[*].coordinates.longitude')
                              || json_type(doc, '$.results[*].coordinates.latitude'))
             AND list_has_all(['NULL', 'VARCHAR'],
                              json_type(doc, '$.results[*].name')
                              || json_type(doc, '$.results[*].sensors[*].parameter.name')
                              || json_type(doc, '$.results[*].sensors[*].parameter.units'))
            THEN 'ok' ELSE 'malformed' END AS state,
       CASE WHEN state = 'ok' THEN json_extract(doc, '$.results[*]') END AS entries
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM location_payloads)
