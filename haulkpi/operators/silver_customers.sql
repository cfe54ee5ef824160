-- silver_customers: one typed row per landed customers record, primary path else fallback, strict conversions.
WITH silver_customers AS (
    SELECT
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END) AS VARCHAR) END AS customer_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END) AS VARCHAR) END AS customer_name,
        CASE WHEN (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') OR json_type(json_extract(j, '$.segment')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.segment')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.segment'), '$') ELSE CAST(json_extract(j, '$.segment') AS VARCHAR) END ELSE 'Unclassified' END AS customer_segment,
        CASE WHEN (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') OR json_type(json_extract(j, '$.region')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.region')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.region'), '$') ELSE CAST(json_extract(j, '$.region') AS VARCHAR) END ELSE 'Unknown' END AS region,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS updated_at
    FROM (
        SELECT *, CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                       THEN CAST(record_json AS JSON) END AS j
        FROM bronze_events WHERE entity = 'customers'
    ) AS b
)
SELECT * FROM silver_customers
