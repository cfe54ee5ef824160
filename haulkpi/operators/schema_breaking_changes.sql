-- schema_breaking_changes: types and fields each candidate removed relative to its tenant's latest baseline.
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
),
type_order AS (
    SELECT snapshot_id, type_name, min(pos) AS first_pos FROM counted GROUP BY ALL
),
fields AS (
    SELECT snapshot_id, type_name, field_name FROM named
    UNION ALL
    SELECT l.snapshot_id, l.type_name, CAST(NULL AS VARCHAR) FROM last_entry l
    WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.snapshot_id = l.snapshot_id AND n.type_name = l.type_name)
),
baselines AS (
    SELECT tenant, snapshot_id AS base_id FROM (
        SELECT tenant, snapshot_id,
               row_number() OVER (PARTITION BY tenant ORDER BY taken_at DESC, snapshot_id DESC) AS rn
        FROM schema_snapshots WHERE kind = 'baseline'
    ) WHERE rn = 1
),
pairs AS (
    SELECT c.snapshot_id, c.tenant, b.base_id,
           CASE WHEN json_valid(c.snapshot_json)
                THEN json_type(CAST(c.snapshot_json AS JSON)) = 'OBJECT'
                     AND COALESCE(json_type(json_extract(CAST(c.snapshot_json AS JSON), '$.types')) = 'ARRAY', FALSE)
                ELSE FALSE END AS readable
    FROM schema_snapshots c JOIN baselines b ON b.tenant = c.tenant
    WHERE c.kind = 'candidate'
),
issues AS (
    SELECT p.snapshot_id, p.tenant, 0 AS k1, bt.type_name AS k2, '' AS k3, 'Type removed: ' || bt.type_name AS issue
    FROM pairs p JOIN (SELECT DISTINCT snapshot_id, type_name FROM fields) bt ON bt.snapshot_id = p.base_id
    WHERE p.readable AND NOT EXISTS (SELECT 1 FROM fields f WHERE f.snapshot_id = p.snapshot_id AND f.type_name = bt.type_name)
    UNION ALL
    SELECT p.snapshot_id, p.tenant, 1, lpad(CAST(o.first_pos AS VARCHAR), 12, '0'), bf.field_name,
           'Field removed: ' || bf.type_name || '.' || bf.field_name
    FROM pairs p JOIN fields bf ON bf.snapshot_id = p.base_id AND bf.field_name IS NOT NULL
    JOIN type_order o ON o.snapshot_id = p.base_id AND o.type_name = bf.type_name
    WHERE p.readable AND NOT EXISTS (SELECT 1 FROM fields f WHERE f.snapshot_id = p.snapshot_id
                                     AND f.type_name = bf.type_name AND f.field_name = bf.field_name)
    UNION ALL
    SELECT snapshot_id, tenant, 0, '', '', 'Unreadable snapshot' FROM pairs WHERE NOT readable
)
SELECT snapshot_id, tenant,
       CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY k1, k2, k3) AS INTEGER) AS issue_no, issue
FROM issues
