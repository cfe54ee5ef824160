-- schema_fields: distinct (type, field) names each readable snapshot defines; the last counted entry of a type wins.
WITH snaps AS (
    SELECT snapshot_id, tenant,
           CASE WHEN json_valid(snapshot_json) THEN CAST(snapshot_json AS JSON) END AS j
    FROM schema_snapshots
),
types AS (
    SELECT s.snapshot_id, s.tenant, CAST(t.key AS INTEGER) AS pos, t.value AS t
    FROM snaps s, json_each(json_extract(s.j, '$.types')) AS t
    WHERE json_type(s.j) = 'OBJECT' AND json_type(json_extract(s.j, '$.types')) = 'ARRAY'
),
counted AS (
    SELECT snapshot_id, tenant, pos, json_extract_string(t, '$.name') AS type_name,
           json_extract(t, '$.fields') AS fields
    FROM types
    WHERE json_type(json_extract(t, '$.name')) = 'VARCHAR' AND json_extract_string(t, '$.name') <> ''
      AND json_type(json_extract(t, '$.fields')) = 'ARRAY'
),
last_entry AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_id, type_name ORDER BY pos DESC) AS rn FROM counted
    ) WHERE rn = 1
),
named AS (
    SELECT DISTINCT l.snapshot_id, l.tenant, l.type_name, json_extract_string(f.value, '$.name') AS field_name
    FROM last_entry l, json_each(l.fields) AS f
    WHERE json_type(json_extract(f.value, '$.name')) = 'VARCHAR' AND json_extract_string(f.value, '$.name') <> ''
)
SELECT snapshot_id, tenant, type_name, field_name FROM named
UNION ALL
SELECT l.snapshot_id, l.tenant, l.type_name, CAST(NULL AS VARCHAR)
FROM last_entry l
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.snapshot_id = l.snapshot_id AND n.type_name = l.type_name)
