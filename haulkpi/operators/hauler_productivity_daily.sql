-- hauler_productivity_daily: loads, trucks, minutes per day and hauler, pay attached by pay date.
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
silver_hauler_pay AS (
    SELECT
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END) AS VARCHAR) END AS pay_item_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END AS hauler_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) AS VARCHAR) END AS ticket_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END), '$') AS DOUBLE) END AS expected_amount,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END), '$') AS DOUBLE) END AS paid_amount,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END), '$') AS DATE) END AS pay_date,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS updated_at
    FROM (
        SELECT *, CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                       THEN CAST(record_json AS JSON) END AS j
        FROM bronze_events WHERE entity = 'hauler_pay'
    ) AS b
),
hauler_pay_daily AS (
    SELECT pay_date AS service_date, hauler_id, sum(expected_amount) AS expected_pay, sum(paid_amount) AS paid_pay
    FROM silver_hauler_pay GROUP BY ALL
),
hauler_productivity_daily AS (
    SELECT b.service_date, b.hauler_id, b.loads_completed, b.trucks_used, b.active_delivery_minutes,
           p.expected_pay, p.paid_pay,
           CASE WHEN p.expected_pay IS NULL OR p.expected_pay = 0 THEN NULL
                ELSE abs((COALESCE(p.paid_pay, 0) - p.expected_pay) / p.expected_pay) * 100 END AS pay_variance_pct
    FROM (
        SELECT CAST(COALESCE(pod_ts, ticket_ts, loaded_ts) AS DATE) AS service_date, hauler_id,
               CAST(count(DISTINCT ticket_id) AS BIGINT) AS loads_completed,
               CAST(count(DISTINCT truck_id) AS BIGINT) AS trucks_used,
               CAST(sum(date_diff('minute', dispatch_assigned_ts, pod_ts)) AS BIGINT) AS active_delivery_minutes
        FROM silver_tickets WHERE COALESCE(pod_ts, ticket_ts, loaded_ts) IS NOT NULL GROUP BY ALL
    ) b
    LEFT JOIN hauler_pay_daily p ON b.service_date = p.service_date AND b.hauler_id = p.hauler_id
)
SELECT * FROM hauler_productivity_daily
