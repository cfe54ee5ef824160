-- ar_aging_by_customer: AR aging per customer with the latest customer details.
WITH silver_invoices AS (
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
latest_customers_all AS (
    SELECT
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.id') IS NOT NULL AND json_type(json_extract(j, '$.id')) <> 'NULL') THEN json_extract(j, '$.id') ELSE json_extract(j, '$.customerId') END) AS VARCHAR) END AS customer_id,
        CASE WHEN NOT ((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) <> 'NULL') OR json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END)) = 'VARCHAR' THEN json_extract_string((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END), '$') ELSE CAST((CASE WHEN (json_extract(j, '$.name') IS NOT NULL AND json_type(json_extract(j, '$.name')) <> 'NULL') THEN json_extract(j, '$.name') ELSE json_extract(j, '$.customerName') END) AS VARCHAR) END AS customer_name,
        CASE WHEN (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.segment') IS NOT NULL AND json_type(json_extract(j, '$.segment')) <> 'NULL') OR json_type(json_extract(j, '$.segment')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.segment')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.segment'), '$') ELSE CAST(json_extract(j, '$.segment') AS VARCHAR) END ELSE 'Unclassified' END AS customer_segment,
        CASE WHEN (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') THEN CASE WHEN NOT (json_extract(j, '$.region') IS NOT NULL AND json_type(json_extract(j, '$.region')) <> 'NULL') OR json_type(json_extract(j, '$.region')) IN ('OBJECT', 'ARRAY') THEN NULL WHEN json_type(json_extract(j, '$.region')) = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.region'), '$') ELSE CAST(json_extract(j, '$.region') AS VARCHAR) END ELSE 'Unknown' END AS region,
        CASE WHEN ((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END) IS NOT NULL AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) <> 'NULL') AND json_type((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END)) = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_replace(json_extract_string((CASE WHEN (json_extract(j, '$.lastUpdatedAt') IS NOT NULL AND json_type(json_extract(j, '$.lastUpdatedAt')) <> 'NULL') THEN json_extract(j, '$.lastUpdatedAt') ELSE json_extract(j, '$.updatedAt') END), '$'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS updated_at,
        b.pulled_at AS bronze_pulled_at, b.record_json AS bronze_record_json
    FROM (
        SELECT *, CASE WHEN json_valid(record_json) AND json_type(CAST(record_json AS JSON)) = 'OBJECT'
                       THEN CAST(record_json AS JSON) END AS j
        FROM bronze_events WHERE entity = 'customers'
    ) AS b
),
latest_customers AS (
    SELECT customer_id, customer_name, customer_segment, region, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                   ORDER BY updated_at DESC NULLS LAST, bronze_pulled_at DESC, bronze_record_json DESC) AS rn
        FROM latest_customers_all WHERE customer_id IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT customer_id, customer_name, customer_segment, region, updated_at FROM latest_customers_all WHERE customer_id IS NULL
)
SELECT a.customer_id, c.customer_name, c.customer_segment, c.region, a.total_open_ar,
       a.ar_current, a.ar_1_30, a.ar_31_60, a.ar_61_90, a.ar_90_plus
FROM (
    SELECT customer_id, sum(open_balance) AS total_open_ar,
           sum(CASE WHEN aging_bucket = 'current' THEN open_balance ELSE 0 END) AS ar_current,
           sum(CASE WHEN aging_bucket = '1_30' THEN open_balance ELSE 0 END) AS ar_1_30,
           sum(CASE WHEN aging_bucket = '31_60' THEN open_balance ELSE 0 END) AS ar_31_60,
           sum(CASE WHEN aging_bucket = '61_90' THEN open_balance ELSE 0 END) AS ar_61_90,
           sum(CASE WHEN aging_bucket = '90_plus' THEN open_balance ELSE 0 END) AS ar_90_plus
    FROM invoice_aging GROUP BY customer_id
) a LEFT JOIN latest_customers c ON c.customer_id = a.customer_id
