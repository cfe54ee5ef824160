-- dispatch_event_summary: per ticket event counts, span, deliveries and usable GPS fixes.
WITH silver_dispatch_events AS (
    SELECT
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END) AS VARCHAR) END AS dispatch_event_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) AS VARCHAR) END AS ticket_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) AS VARCHAR) END AS truck_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END AS hauler_id,
        CASE WHEN (json_extract(j, '$.eventType') IS NOT NULL AND json_type(json_extract(j, '$.eventType')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.eventType') IS NOT NULL AND json_type(json_extract(j, '$.eventType')) <> 'NULL') OR json_type(json_extract(j, '$.eventType')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.eventType')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.eventType'), '$') ELSE CAST(json_extract(j, '$.eventType') AS VARCHAR) END ELSE 'UNKNOWN' END AS event_type,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS event_ts,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END), '$') AS DOUBLE) END AS latitude,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END), '$') AS DOUBLE) END AS longitude,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS updated_at
    FROM (
        SELECT *, CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                       THEN CAST(record_json AS JSON) END AS j
        FROM bronze_events WHERE entity = 'dispatch_events'
    ) AS b
)
SELECT ticket_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT event_type) AS BIGINT) AS event_types,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       CAST(count(*) FILTER (WHERE event_type = 'DELIVERED') AS BIGINT) AS delivered_events,
       CAST(count(*) FILTER (WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                              AND NOT (latitude = 0 AND longitude = 0)) AS BIGINT) AS valid_positions
FROM silver_dispatch_events WHERE ticket_id IS NOT NULL GROUP BY ticket_id
