-- bronze_validation: bronze rows that cannot be modelled, with the first failing reason.
SELECT entity, pulled_at, window_start, record_json,
       CASE WHEN entity NOT IN (SELECT entity FROM entity_config) THEN 'unknown_entity'
            WHEN NOT (json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT') THEN 'not_json_object'
            WHEN window_end <= window_start THEN 'window_reversed' END AS reason
FROM bronze_events
WHERE entity NOT IN (SELECT entity FROM entity_config)
   OR NOT (json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT')
   OR window_end <= window_start
