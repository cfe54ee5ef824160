-- orders_by_schedule: order rows and distinct orders per scheduled date and status.
WITH silver_orders AS (
    SELECT
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.orderId') END) AS VARCHAR) END AS order_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.jobId') IS NOT NULL AND json_type(json_extract(j, '$.jobId')) <> 'NULL') THEN json_extract(j, '$.jobId') ELSE json_extract(j, '$.job.id') END) AS VARCHAR) END AS job_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.phaseId') IS NOT NULL AND json_type(json_extract(j, '$.phaseId')) <> 'NULL') THEN json_extract(j, '$.phaseId') ELSE json_extract(j, '$.phase.id') END) AS VARCHAR) END AS phase_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.customerId') IS NOT NULL AND json_type(json_extract(j, '$.customerId')) <> 'NULL') THEN json_extract(j, '$.customerId') ELSE json_extract(j, '$.customer.id') END) AS VARCHAR) END AS customer_id,
        CASE WHEN (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.status') IS NOT NULL AND json_type(json_extract(j, '$.status')) <> 'NULL') OR json_type(json_extract(j, '$.status')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.status')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.status'), '$') ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END ELSE 'UNKNOWN' END AS status,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END), '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string((CASE WHEN (json_extract(j, '$.scheduledDate') IS NOT NULL AND json_type(json_extract(j, '$.scheduledDate')) <> 'NULL') THEN json_extract(j, '$.scheduledDate') ELSE json_extract(j, '$.dispatchDate') END), '$') AS DATE) END AS scheduled_date,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS updated_at
    FROM (
        SELECT *, CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                       THEN CAST(record_json AS JSON) END AS j
        FROM bronze_events WHERE entity = 'orders'
    ) AS b
)
SELECT scheduled_date, status, CAST(count(*) AS BIGINT) AS order_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM silver_orders GROUP BY ALL
