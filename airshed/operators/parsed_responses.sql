-- Each response once, with its state and, if that is ok, its entries.
SELECT response_id, poll_id, location_id, fetched_at,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(doc, '$.results'), 'NULL') = 'NULL' THEN 'error'
            WHEN json_type(doc, '$.results') = 'ARRAY'
             AND list_has_all(['NULL', 'OBJECT'],
                              json_type(doc, '$.results[*]') || json_type(doc, '$.results[*].datetime'))
             AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(doc, '$.results[*].sensorsId'))
             AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, '$.results[*].value'))
             AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.results[*].datetime.utc'))
            THEN 'ok' ELSE 'malformed' END AS state,
       CASE WHEN state = 'ok' THEN json_extract(doc, '$.results[*]') END AS entries
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM latest_payloads)
