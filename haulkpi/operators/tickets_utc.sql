-- tickets_utc: ticket times as UTC instants and the local service date in America/Chicago.
WITH utc AS (
    SELECT
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END) AS VARCHAR) END AS ticket_id,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes((CASE WHEN regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 5, 2) AS INTEGER)) END)) END AS check_in_ts,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes((CASE WHEN regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 5, 2) AS INTEGER)) END)) END AS loaded_ts,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes((CASE WHEN regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 5, 2) AS INTEGER)) END)) END AS ticket_ts,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes((CASE WHEN regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 5, 2) AS INTEGER)) END)) END AS dispatch_assigned_ts,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes((CASE WHEN regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), 5, 2) AS INTEGER)) END)) END AS pod_ts
    FROM (
        SELECT CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                    THEN CAST(record_json AS JSON) END AS j
        FROM bronze_events WHERE entity = 'tickets'
    ) AS b
)
SELECT ticket_id, check_in_ts, loaded_ts, ticket_ts, dispatch_assigned_ts, pod_ts,
       CAST(timezone('America/Chicago', COALESCE(ticket_ts, loaded_ts, check_in_ts) AT TIME ZONE 'UTC') AS DATE)
           AS service_date_local
FROM utc
