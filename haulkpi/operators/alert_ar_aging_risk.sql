-- alert_ar_aging_risk: most recent threshold breaches with formatted details.
WITH silver_tickets AS (
    SELECT
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END) AS VARCHAR) END AS ticket_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END) AS VARCHAR) END AS order_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END AS customer_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END) AS VARCHAR) END AS location_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END) AS VARCHAR) END AS lane_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END) AS VARCHAR) END AS product_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END) AS VARCHAR) END AS product_name,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END) AS VARCHAR) END AS unit_of_measure,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END), '$') AS DOUBLE) END AS target_weight,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END), '$') AS DOUBLE) END AS net_weight,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS check_in_ts,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS loaded_ts,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS ticket_ts,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS dispatch_assigned_ts,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS pod_ts,
        CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END AS status,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) AS VARCHAR) END AS truck_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END AS hauler_id,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS updated_at
    FROM (
        SELECT *, CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                       THEN CAST(record_json AS JSON) END AS j
        FROM bronze_events WHERE entity = 'tickets'
    ) AS b
),
ticket_metrics AS (
    SELECT
        CAST(COALESCE(ticket_ts, loaded_ts, check_in_ts) AS DATE) AS service_date,
        COALESCE(location_id, 'Unknown') AS location_id,
        lane_id, ticket_id, check_in_ts, loaded_ts, ticket_ts, target_weight, net_weight,
        date_diff('minute', check_in_ts, loaded_ts) AS time_in_yard_minutes,
        date_diff('minute', loaded_ts, ticket_ts) AS time_to_ticket_minutes,
        CASE WHEN target_weight IS NOT NULL AND target_weight <> 0 AND net_weight IS NOT NULL
             THEN abs((net_weight - target_weight) / target_weight) * 100 END AS load_variance_pct
    FROM silver_tickets
    WHERE COALESCE(ticket_ts, loaded_ts, check_in_ts) IS NOT NULL
),
lane_hours AS (
    SELECT service_date, location_id, lane_id,
           CAST(greatest(1, date_diff('hour', min(COALESCE(check_in_ts, loaded_ts, ticket_ts)),
                                     max(COALESCE(ticket_ts, loaded_ts, check_in_ts)))) AS BIGINT) AS active_hours,
           CAST(count(*) AS BIGINT) AS lane_tickets
    FROM ticket_metrics
    GROUP BY ALL
),
lane_totals AS (
    SELECT b.service_date, b.location_id, CAST(sum(l.active_hours) AS BIGINT) AS total_lane_hours
    FROM ticket_metrics b JOIN lane_hours l
      ON b.service_date = l.service_date AND b.location_id = l.location_id AND b.lane_id = l.lane_id
    GROUP BY ALL
),
site AS (
    SELECT service_date, location_id,
           CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets_count,
           avg(time_in_yard_minutes) AS avg_time_in_yard_minutes,
           avg(time_to_ticket_minutes) AS avg_time_to_ticket_minutes,
           avg(load_variance_pct) AS avg_load_variance_pct,
           CAST(sum(CASE WHEN load_variance_pct > 5 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS high_variance_rate,
           CAST(count(DISTINCT lane_id) AS BIGINT) AS active_lanes
    FROM ticket_metrics GROUP BY ALL
),
plant_ops_daily AS (
SELECT s.service_date, s.location_id, s.tickets_count, s.avg_time_in_yard_minutes, s.avg_time_to_ticket_minutes,
       s.avg_load_variance_pct, s.high_variance_rate, s.active_lanes, t.total_lane_hours,
       CAST(s.tickets_count AS DOUBLE) / NULLIF(t.total_lane_hours, 0) AS tickets_per_lane_hour
FROM site s LEFT JOIN lane_totals t ON s.service_date = t.service_date AND s.location_id = t.location_id
),
delivery_metrics AS (
    SELECT CAST(COALESCE(pod_ts, dispatch_assigned_ts, ticket_ts) AS DATE) AS service_date,
           COALESCE(location_id, 'Unknown') AS location_id, ticket_id, truck_id, hauler_id,
           dispatch_assigned_ts, pod_ts,
           date_diff('minute', dispatch_assigned_ts, pod_ts) AS delivery_minutes,
           CAST(CASE WHEN date_diff('minute', dispatch_assigned_ts, pod_ts) <= 90 THEN 1 ELSE 0 END AS INTEGER) AS on_time_flag
    FROM silver_tickets
    WHERE COALESCE(pod_ts, dispatch_assigned_ts, ticket_ts) IS NOT NULL
),
dispatch_daily AS (
    SELECT service_date, location_id,
           CAST(count(DISTINCT ticket_id) AS BIGINT) AS deliveries,
           avg(delivery_minutes) AS avg_delivery_minutes,
           CAST(sum(on_time_flag) AS DOUBLE) / count(*) AS on_time_delivery_rate,
           CAST(count(DISTINCT truck_id) AS BIGINT) AS active_trucks,
           CAST(count(DISTINCT hauler_id) AS BIGINT) AS active_haulers
    FROM delivery_metrics GROUP BY ALL
),
silver_invoices AS (
    SELECT
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END) AS VARCHAR) END AS invoice_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END AS customer_id,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END), '$') AS DATE) END AS invoice_date,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END), '$') AS DATE) END AS due_date,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END), '$') AS DOUBLE) END AS invoice_amount,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END), '$') AS DOUBLE) END AS open_balance,
        CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END AS status,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS updated_at
    FROM (
        SELECT *, CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                       THEN CAST(record_json AS JSON) END AS j
        FROM bronze_events WHERE entity = 'invoices'
    ) AS b
),
invoice_aging AS (
    SELECT DATE '2026-07-01' AS as_of_date, invoice_id, customer_id, due_date, open_balance,
           CASE WHEN due_date IS NULL THEN 'unknown'
                WHEN DATE '2026-07-01' - due_date <= 0 THEN 'current'
                WHEN DATE '2026-07-01' - due_date <= 30 THEN '1_30'
                WHEN DATE '2026-07-01' - due_date <= 60 THEN '31_60'
                WHEN DATE '2026-07-01' - due_date <= 90 THEN '61_90'
                ELSE '90_plus' END AS aging_bucket
    FROM silver_invoices WHERE open_balance > 0
),
billing_ar_daily AS (
    SELECT as_of_date, sum(open_balance) AS total_open_ar,
           sum(CASE WHEN aging_bucket = 'current' THEN open_balance ELSE 0 END) AS ar_current,
           sum(CASE WHEN aging_bucket = '1_30' THEN open_balance ELSE 0 END) AS ar_1_30,
           sum(CASE WHEN aging_bucket = '31_60' THEN open_balance ELSE 0 END) AS ar_31_60,
           sum(CASE WHEN aging_bucket = '61_90' THEN open_balance ELSE 0 END) AS ar_61_90,
           sum(CASE WHEN aging_bucket = '90_plus' THEN open_balance ELSE 0 END) AS ar_90_plus,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS customers_with_open_ar
    FROM invoice_aging GROUP BY as_of_date
),
a4 AS (
    SELECT 'ar_aging_risk' AS alert_name, 'high' AS severity,
           strftime(as_of_date, '%Y-%m-%d') || ' ar_90_plus=' || printf('%.2f', ar_90_plus) AS details,
           CAST(row_number() OVER (ORDER BY as_of_date DESC) AS INTEGER) AS rank
    FROM billing_ar_daily WHERE ar_90_plus > 10000.0
    ORDER BY as_of_date DESC LIMIT 5
)
SELECT * FROM a4
