-- hauler_pay_daily: expected and paid pay per pay date and hauler.
WITH silver_hauler_pay AS (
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
)
SELECT * FROM hauler_pay_daily
