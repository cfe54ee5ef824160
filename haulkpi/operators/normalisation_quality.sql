-- normalisation_quality: per entity and silver column, rows, NULL results, fallback use and failed conversions.
WITH src_tickets AS (
    SELECT CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                THEN CAST(record_json AS JSON) END AS j
    FROM bronze_events WHERE entity = 'tickets'
),
src_orders AS (
    SELECT CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                THEN CAST(record_json AS JSON) END AS j
    FROM bronze_events WHERE entity = 'orders'
),
src_dispatch_events AS (
    SELECT CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                THEN CAST(record_json AS JSON) END AS j
    FROM bronze_events WHERE entity = 'dispatch_events'
),
src_customers AS (
    SELECT CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                THEN CAST(record_json AS JSON) END AS j
    FROM bronze_events WHERE entity = 'customers'
),
src_invoices AS (
    SELECT CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                THEN CAST(record_json AS JSON) END AS j
    FROM bronze_events WHERE entity = 'invoices'
),
src_hauler_pay AS (
    SELECT CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                THEN CAST(record_json AS JSON) END AS j
    FROM bronze_events WHERE entity = 'hauler_pay'
)
    SELECT 'tickets' AS entity, 'ticket_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') AND (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') OR (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.ticketId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') AND (json_extract(j, '$.order.id') IS NOT NULL AND json_type(json_extract(j, '$.order.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') OR (json_extract(j, '$.order.id') IS NOT NULL AND json_type(json_extract(j, '$.order.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL') THEN json_extract(j, '$.orderId') ELSE json_extract(j, '$.order.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') AND (json_extract(j, '$.customer.id') IS NOT NULL AND json_type(json_extract(j, '$.customer.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') OR (json_extract(j, '$.customer.id') IS NOT NULL AND json_type(json_extract(j, '$.customer.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'location_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') AND (json_extract(j, '$.yardId') IS NOT NULL AND json_type(json_extract(j, '$.yardId')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') OR (json_extract(j, '$.yardId') IS NOT NULL AND json_type(json_extract(j, '$.yardId')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.locationId') IS NOT NULL AND json_type(json_extract(j, '$.locationId')) <> 'NULL') THEN json_extract(j, '$.locationId') ELSE json_extract(j, '$.yardId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'lane_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') AND (json_extract(j, '$.scaleLaneId') IS NOT NULL AND json_type(json_extract(j, '$.scaleLaneId')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') OR (json_extract(j, '$.scaleLaneId') IS NOT NULL AND json_type(json_extract(j, '$.scaleLaneId')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.laneId') IS NOT NULL AND json_type(json_extract(j, '$.laneId')) <> 'NULL') THEN json_extract(j, '$.laneId') ELSE json_extract(j, '$.scaleLaneId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') AND (json_extract(j, '$.product.id') IS NOT NULL AND json_type(json_extract(j, '$.product.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') OR (json_extract(j, '$.product.id') IS NOT NULL AND json_type(json_extract(j, '$.product.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.productId') IS NOT NULL AND json_type(json_extract(j, '$.productId')) <> 'NULL') THEN json_extract(j, '$.productId') ELSE json_extract(j, '$.product.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'product_name' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') AND (json_extract(j, '$.product.name') IS NOT NULL AND json_type(json_extract(j, '$.product.name')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') OR (json_extract(j, '$.product.name') IS NOT NULL AND json_type(json_extract(j, '$.product.name')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.productName') IS NOT NULL AND json_type(json_extract(j, '$.productName')) <> 'NULL') THEN json_extract(j, '$.productName') ELSE json_extract(j, '$.product.name') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'unit_of_measure' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') AND (json_extract(j, '$.uom') IS NOT NULL AND json_type(json_extract(j, '$.uom')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') OR (json_extract(j, '$.uom') IS NOT NULL AND json_type(json_extract(j, '$.uom')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.unitOfMeasure') IS NOT NULL AND json_type(json_extract(j, '$.unitOfMeasure')) <> 'NULL') THEN json_extract(j, '$.unitOfMeasure') ELSE json_extract(j, '$.uom') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'target_weight' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') AND (json_extract(j, '$.targetNetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetNetWeight')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') OR (json_extract(j, '$.targetNetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetNetWeight')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.targetWeight') IS NOT NULL AND json_type(json_extract(j, '$.targetWeight')) <> 'NULL') THEN json_extract(j, '$.targetWeight') ELSE json_extract(j, '$.targetNetWeight') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'net_weight' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') AND (json_extract(j, '$.actualNetWeight') IS NOT NULL AND json_type(json_extract(j, '$.actualNetWeight')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') OR (json_extract(j, '$.actualNetWeight') IS NOT NULL AND json_type(json_extract(j, '$.actualNetWeight')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.netWeight') IS NOT NULL AND json_type(json_extract(j, '$.netWeight')) <> 'NULL') THEN json_extract(j, '$.netWeight') ELSE json_extract(j, '$.actualNetWeight') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'check_in_ts' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') AND (json_extract(j, '$.inYard.checkInAt') IS NOT NULL AND json_type(json_extract(j, '$.inYard.checkInAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') OR (json_extract(j, '$.inYard.checkInAt') IS NOT NULL AND json_type(json_extract(j, '$.inYard.checkInAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.checkInTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.checkInTimestamp')) <> 'NULL') THEN json_extract(j, '$.checkInTimestamp') ELSE json_extract(j, '$.inYard.checkInAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'loaded_ts' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') AND (json_extract(j, '$.loadedAt') IS NOT NULL AND json_type(json_extract(j, '$.loadedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') OR (json_extract(j, '$.loadedAt') IS NOT NULL AND json_type(json_extract(j, '$.loadedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.loadedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.loadedTimestamp')) <> 'NULL') THEN json_extract(j, '$.loadedTimestamp') ELSE json_extract(j, '$.loadedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'ticket_ts' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') AND (json_extract(j, '$.issuedAt') IS NOT NULL AND json_type(json_extract(j, '$.issuedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') OR (json_extract(j, '$.issuedAt') IS NOT NULL AND json_type(json_extract(j, '$.issuedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.ticketTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.ticketTimestamp')) <> 'NULL') THEN json_extract(j, '$.ticketTimestamp') ELSE json_extract(j, '$.issuedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'dispatch_assigned_ts' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') AND (json_extract(j, '$.dispatch.assignedAt') IS NOT NULL AND json_type(json_extract(j, '$.dispatch.assignedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') OR (json_extract(j, '$.dispatch.assignedAt') IS NOT NULL AND json_type(json_extract(j, '$.dispatch.assignedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.dispatchAssignedTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.dispatchAssignedTimestamp')) <> 'NULL') THEN json_extract(j, '$.dispatchAssignedTimestamp') ELSE json_extract(j, '$.dispatch.assignedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'pod_ts' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') AND (json_extract(j, '$.proofOfDelivery.deliveredAt') IS NOT NULL AND json_type(json_extract(j, '$.proofOfDelivery.deliveredAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') OR (json_extract(j, '$.proofOfDelivery.deliveredAt') IS NOT NULL AND json_type(json_extract(j, '$.proofOfDelivery.deliveredAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.podTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.podTimestamp')) <> 'NULL') THEN json_extract(j, '$.podTimestamp') ELSE json_extract(j, '$.proofOfDelivery.deliveredAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'status' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') AND (CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'truck_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') AND (json_extract(j, '$.truck.id') IS NOT NULL AND json_type(json_extract(j, '$.truck.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') OR (json_extract(j, '$.truck.id') IS NOT NULL AND json_type(json_extract(j, '$.truck.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'hauler_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') AND (json_extract(j, '$.hauler.id') IS NOT NULL AND json_type(json_extract(j, '$.hauler.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') OR (json_extract(j, '$.hauler.id') IS NOT NULL AND json_type(json_extract(j, '$.hauler.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'tickets' AS entity, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') AND (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') OR (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_tickets
UNION ALL
    SELECT 'orders' AS entity, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') AND (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') OR (json_extract(j, '$.orderId') IS NOT NULL AND json_type(json_extract(j, '$.orderId')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_orders
UNION ALL
    SELECT 'orders' AS entity, 'job_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') AND (json_extract(j, '$.job.id') IS NOT NULL AND json_type(json_extract(j, '$.job.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') OR (json_extract(j, '$.job.id') IS NOT NULL AND json_type(json_extract(j, '$.job.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_orders
UNION ALL
    SELECT 'orders' AS entity, 'phase_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') AND (json_extract(j, '$.phase.id') IS NOT NULL AND json_type(json_extract(j, '$.phase.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') OR (json_extract(j, '$.phase.id') IS NOT NULL AND json_type(json_extract(j, '$.phase.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_orders
UNION ALL
    SELECT 'orders' AS entity, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') AND (json_extract(j, '$.customer.id') IS NOT NULL AND json_type(json_extract(j, '$.customer.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') OR (json_extract(j, '$.customer.id') IS NOT NULL AND json_type(json_extract(j, '$.customer.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_orders
UNION ALL
    SELECT 'orders' AS entity, 'status' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') AND (CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_orders
UNION ALL
    SELECT 'orders' AS entity, 'scheduled_date' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END), '$') AS DATE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') AND (json_extract(j, '$.dispatchDate') IS NOT NULL AND json_type(json_extract(j, '$.dispatchDate')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') OR (json_extract(j, '$.dispatchDate') IS NOT NULL AND json_type(json_extract(j, '$.dispatchDate')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END), '$') AS DATE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_orders
UNION ALL
    SELECT 'orders' AS entity, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') AND (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') OR (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_orders
UNION ALL
    SELECT 'dispatch_events' AS entity, 'dispatch_event_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') AND (json_extract(j, '$.eventId') IS NOT NULL AND json_type(json_extract(j, '$.eventId')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') OR (json_extract(j, '$.eventId') IS NOT NULL AND json_type(json_extract(j, '$.eventId')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.eventId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'dispatch_events' AS entity, 'ticket_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') AND (json_extract(j, '$.ticket.id') IS NOT NULL AND json_type(json_extract(j, '$.ticket.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') OR (json_extract(j, '$.ticket.id') IS NOT NULL AND json_type(json_extract(j, '$.ticket.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'dispatch_events' AS entity, 'truck_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') AND (json_extract(j, '$.truck.id') IS NOT NULL AND json_type(json_extract(j, '$.truck.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') OR (json_extract(j, '$.truck.id') IS NOT NULL AND json_type(json_extract(j, '$.truck.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.truckId') IS NOT NULL AND json_type(json_extract(j, '$.truckId')) <> 'NULL') THEN json_extract(j, '$.truckId') ELSE json_extract(j, '$.truck.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'dispatch_events' AS entity, 'hauler_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') AND (json_extract(j, '$.hauler.id') IS NOT NULL AND json_type(json_extract(j, '$.hauler.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') OR (json_extract(j, '$.hauler.id') IS NOT NULL AND json_type(json_extract(j, '$.hauler.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'dispatch_events' AS entity, 'event_type' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN (json_extract(j, '$.eventType') IS NOT NULL AND json_type(json_extract(j, '$.eventType')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.eventType') IS NOT NULL AND json_type(json_extract(j, '$.eventType')) <> 'NULL') OR json_type(json_extract(j, '$.eventType')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.eventType')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.eventType'), '$') ELSE CAST(json_extract(j, '$.eventType') AS VARCHAR) END ELSE 'UNKNOWN' END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE (json_extract(j, '$.eventType') IS NOT NULL AND json_type(json_extract(j, '$.eventType')) <> 'NULL') AND (CASE WHEN (json_extract(j, '$.eventType') IS NOT NULL AND json_type(json_extract(j, '$.eventType')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.eventType') IS NOT NULL AND json_type(json_extract(j, '$.eventType')) <> 'NULL') OR json_type(json_extract(j, '$.eventType')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.eventType')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.eventType'), '$') ELSE CAST(json_extract(j, '$.eventType') AS VARCHAR) END ELSE 'UNKNOWN' END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'dispatch_events' AS entity, 'event_ts' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') AND (json_extract(j, '$.createdAt') IS NOT NULL AND json_type(json_extract(j, '$.createdAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') OR (json_extract(j, '$.createdAt') IS NOT NULL AND json_type(json_extract(j, '$.createdAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.eventTimestamp') IS NOT NULL AND json_type(json_extract(j, '$.eventTimestamp')) <> 'NULL') THEN json_extract(j, '$.eventTimestamp') ELSE json_extract(j, '$.createdAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'dispatch_events' AS entity, 'latitude' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') AND (json_extract(j, '$.position.latitude') IS NOT NULL AND json_type(json_extract(j, '$.position.latitude')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') OR (json_extract(j, '$.position.latitude') IS NOT NULL AND json_type(json_extract(j, '$.position.latitude')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.latitude') IS NOT NULL AND json_type(json_extract(j, '$.latitude')) <> 'NULL') THEN json_extract(j, '$.latitude') ELSE json_extract(j, '$.position.latitude') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'dispatch_events' AS entity, 'longitude' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') AND (json_extract(j, '$.position.longitude') IS NOT NULL AND json_type(json_extract(j, '$.position.longitude')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') OR (json_extract(j, '$.position.longitude') IS NOT NULL AND json_type(json_extract(j, '$.position.longitude')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.longitude') IS NOT NULL AND json_type(json_extract(j, '$.longitude')) <> 'NULL') THEN json_extract(j, '$.longitude') ELSE json_extract(j, '$.position.longitude') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'dispatch_events' AS entity, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') AND (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') OR (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_dispatch_events
UNION ALL
    SELECT 'customers' AS entity, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') AND (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') OR (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_customers
UNION ALL
    SELECT 'customers' AS entity, 'customer_name' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') AND (json_extract(j, '$.customerName') IS NOT NULL AND json_type(json_extract(j, '$.customerName')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') OR (json_extract(j, '$.customerName') IS NOT NULL AND json_type(json_extract(j, '$.customerName')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_customers
UNION ALL
    SELECT 'customers' AS entity, 'customer_segment' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') OR json_type(json_extract(j, '$.segment')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.segment')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.segment'), '$') ELSE CAST(json_extract(j, '$.segment') AS VARCHAR) END ELSE 'Unclassified' END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') AND (CASE WHEN (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') OR json_type(json_extract(j, '$.segment')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.segment')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.segment'), '$') ELSE CAST(json_extract(j, '$.segment') AS VARCHAR) END ELSE 'Unclassified' END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_customers
UNION ALL
    SELECT 'customers' AS entity, 'region' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') OR json_type(json_extract(j, '$.region')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.region')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.region'), '$') ELSE CAST(json_extract(j, '$.region') AS VARCHAR) END ELSE 'Unknown' END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') AND (CASE WHEN (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') OR json_type(json_extract(j, '$.region')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.region')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.region'), '$') ELSE CAST(json_extract(j, '$.region') AS VARCHAR) END ELSE 'Unknown' END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_customers
UNION ALL
    SELECT 'customers' AS entity, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') AND (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') OR (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_customers
UNION ALL
    SELECT 'invoices' AS entity, 'invoice_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') AND (json_extract(j, '$.invoiceId') IS NOT NULL AND json_type(json_extract(j, '$.invoiceId')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') OR (json_extract(j, '$.invoiceId') IS NOT NULL AND json_type(json_extract(j, '$.invoiceId')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.invoiceId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_invoices
UNION ALL
    SELECT 'invoices' AS entity, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') AND (json_extract(j, '$.customer.id') IS NOT NULL AND json_type(json_extract(j, '$.customer.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') OR (json_extract(j, '$.customer.id') IS NOT NULL AND json_type(json_extract(j, '$.customer.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_invoices
UNION ALL
    SELECT 'invoices' AS entity, 'invoice_date' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END), '$') AS DATE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') AND (json_extract(j, '$.issuedDate') IS NOT NULL AND json_type(json_extract(j, '$.issuedDate')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') OR (json_extract(j, '$.issuedDate') IS NOT NULL AND json_type(json_extract(j, '$.issuedDate')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.invoiceDate') IS NOT NULL AND json_type(json_extract(j, '$.invoiceDate')) <> 'NULL') THEN json_extract(j, '$.invoiceDate') ELSE json_extract(j, '$.issuedDate') END), '$') AS DATE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_invoices
UNION ALL
    SELECT 'invoices' AS entity, 'due_date' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END), '$') AS DATE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') AND (json_extract(j, '$.paymentDueDate') IS NOT NULL AND json_type(json_extract(j, '$.paymentDueDate')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') OR (json_extract(j, '$.paymentDueDate') IS NOT NULL AND json_type(json_extract(j, '$.paymentDueDate')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.dueDate') IS NOT NULL AND json_type(json_extract(j, '$.dueDate')) <> 'NULL') THEN json_extract(j, '$.dueDate') ELSE json_extract(j, '$.paymentDueDate') END), '$') AS DATE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_invoices
UNION ALL
    SELECT 'invoices' AS entity, 'invoice_amount' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') AND (json_extract(j, '$.invoiceAmount') IS NOT NULL AND json_type(json_extract(j, '$.invoiceAmount')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') OR (json_extract(j, '$.invoiceAmount') IS NOT NULL AND json_type(json_extract(j, '$.invoiceAmount')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.amount') IS NOT NULL AND json_type(json_extract(j, '$.amount')) <> 'NULL') THEN json_extract(j, '$.amount') ELSE json_extract(j, '$.invoiceAmount') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_invoices
UNION ALL
    SELECT 'invoices' AS entity, 'open_balance' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') AND (json_extract(j, '$.balanceDue') IS NOT NULL AND json_type(json_extract(j, '$.balanceDue')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') OR (json_extract(j, '$.balanceDue') IS NOT NULL AND json_type(json_extract(j, '$.balanceDue')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.openBalance') IS NOT NULL AND json_type(json_extract(j, '$.openBalance')) <> 'NULL') THEN json_extract(j, '$.openBalance') ELSE json_extract(j, '$.balanceDue') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_invoices
UNION ALL
    SELECT 'invoices' AS entity, 'status' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') AND (CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_invoices
UNION ALL
    SELECT 'invoices' AS entity, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') AND (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') OR (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_invoices
UNION ALL
    SELECT 'hauler_pay' AS entity, 'pay_item_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') AND (json_extract(j, '$.payItemId') IS NOT NULL AND json_type(json_extract(j, '$.payItemId')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') OR (json_extract(j, '$.payItemId') IS NOT NULL AND json_type(json_extract(j, '$.payItemId')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.payItemId') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_hauler_pay
UNION ALL
    SELECT 'hauler_pay' AS entity, 'hauler_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') AND (json_extract(j, '$.hauler.id') IS NOT NULL AND json_type(json_extract(j, '$.hauler.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') OR (json_extract(j, '$.hauler.id') IS NOT NULL AND json_type(json_extract(j, '$.hauler.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.haulerId') IS NOT NULL AND json_type(json_extract(j, '$.haulerId')) <> 'NULL') THEN json_extract(j, '$.haulerId') ELSE json_extract(j, '$.hauler.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_hauler_pay
UNION ALL
    SELECT 'hauler_pay' AS entity, 'ticket_id' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') AND (json_extract(j, '$.ticket.id') IS NOT NULL AND json_type(json_extract(j, '$.ticket.id')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') OR (json_extract(j, '$.ticket.id') IS NOT NULL AND json_type(json_extract(j, '$.ticket.id')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.ticketId') IS NOT NULL AND json_type(json_extract(j, '$.ticketId')) <> 'NULL') THEN json_extract(j, '$.ticketId') ELSE json_extract(j, '$.ticket.id') END) AS VARCHAR) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_hauler_pay
UNION ALL
    SELECT 'hauler_pay' AS entity, 'expected_amount' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') AND (json_extract(j, '$.calculatedFreight') IS NOT NULL AND json_type(json_extract(j, '$.calculatedFreight')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') OR (json_extract(j, '$.calculatedFreight') IS NOT NULL AND json_type(json_extract(j, '$.calculatedFreight')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.expectedAmount') IS NOT NULL AND json_type(json_extract(j, '$.expectedAmount')) <> 'NULL') THEN json_extract(j, '$.expectedAmount') ELSE json_extract(j, '$.calculatedFreight') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_hauler_pay
UNION ALL
    SELECT 'hauler_pay' AS entity, 'paid_amount' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') AND (json_extract(j, '$.actualPaidAmount') IS NOT NULL AND json_type(json_extract(j, '$.actualPaidAmount')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') OR (json_extract(j, '$.actualPaidAmount') IS NOT NULL AND json_type(json_extract(j, '$.actualPaidAmount')) <> 'NULL')) AND (CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) <> 'NULL') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END) AS DOUBLE) WHEN json_type((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END), '$'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.paidAmount') IS NOT NULL AND json_type(json_extract(j, '$.paidAmount')) <> 'NULL') THEN json_extract(j, '$.paidAmount') ELSE json_extract(j, '$.actualPaidAmount') END), '$') AS DOUBLE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_hauler_pay
UNION ALL
    SELECT 'hauler_pay' AS entity, 'pay_date' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END), '$') AS DATE) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') AND (json_extract(j, '$.paidAt') IS NOT NULL AND json_type(json_extract(j, '$.paidAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') OR (json_extract(j, '$.paidAt') IS NOT NULL AND json_type(json_extract(j, '$.paidAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.payDate') IS NOT NULL AND json_type(json_extract(j, '$.payDate')) <> 'NULL') THEN json_extract(j, '$.payDate') ELSE json_extract(j, '$.paidAt') END), '$') AS DATE) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_hauler_pay
UNION ALL
    SELECT 'hauler_pay' AS entity, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS nulls,
           CAST(count(*) FILTER (WHERE (NOT (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') AND (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL'))) AS BIGINT) AS from_fallback,
           CAST(count(*) FILTER (WHERE ((json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') OR (json_extract(j, '$.updatedAt') IS NOT NULL AND json_type(json_extract(j, '$.updatedAt')) <> 'NULL')) AND (CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failed_conversion
    FROM src_hauler_pay
