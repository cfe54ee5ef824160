-- advance_checkpoint: per entity the end of its last completed window; other state rows kept.
WITH p AS (
    SELECT a.*, c.root_path, c.page_info_path,
           CASE WHEN json_valid(a.payload) THEN CAST(a.payload AS JSON) END AS j
    FROM api_pages a LEFT JOIN entity_config c ON c.entity = a.entity
),
q AS (
    SELECT *,
           json_extract(j, '$.errors') AS errs,
           json_extract(j, '$.data') AS dat,
           json_extract(j, '$.' || root_path) AS nodes,
           json_extract(j, '$.' || page_info_path) AS info
    FROM p
),
r AS (
    SELECT *,
           CASE WHEN errs IS NOT NULL AND json_type(errs) <> 'NULL'
                     AND NOT (json_type(errs) = 'ARRAY' AND json_array_length(errs) = 0)
                     AND NOT (json_type(errs) = 'OBJECT' AND CAST(errs AS VARCHAR) = '{}')
                     AND NOT (json_type(errs) = 'VARCHAR' AND json_extract_string(errs, '$') = '') THEN 'errors'
                WHEN dat IS NULL OR json_type(dat) = 'NULL' OR root_path IS NULL THEN 'no_data'
                WHEN nodes IS NULL OR json_type(nodes) = 'NULL' OR info IS NULL OR json_type(info) = 'NULL'
                     THEN 'missing_path'
                WHEN json_type(nodes) <> 'ARRAY' OR json_type(info) <> 'OBJECT' THEN 'wrong_type' END AS page_reason,
           CASE WHEN json_type(nodes) = 'ARRAY' THEN json_array_length(nodes) ELSE 0 END AS n_records,
           COALESCE(json_extract_string(info, '$.hasNextPage') = 'true', FALSE) AS has_next,
           json_extract_string(info, '$.endCursor') AS end_cursor,
           sha256(payload) AS digest
    FROM q
),
totals AS (
    SELECT fetch_id, CAST(count(*) AS BIGINT) AS pages, CAST(sum(n_records) AS BIGINT) AS records FROM r GROUP BY fetch_id
),
d AS (SELECT DISTINCT ON (fetch_id, page_no, digest) * FROM r ORDER BY fetch_id, page_no, digest),
w AS (
    SELECT *, lag(page_no) OVER o AS prev_no, lag(end_cursor) OVER o AS prev_cursor,
           lead(page_no) OVER o IS NULL AS is_last
    FROM d WINDOW o AS (PARTITION BY fetch_id ORDER BY page_no, digest)
),
x AS (
    SELECT *, COALESCE(page_reason,
               CASE WHEN COALESCE(prev_no, 0) + 1 <> page_no OR after_cursor IS DISTINCT FROM prev_cursor
                         OR (NOT is_last AND NOT has_next) OR (is_last AND has_next) THEN 'incomplete' END) AS reason
    FROM w
),
f AS (
    SELECT fetch_id, any_value(entity) AS entity, any_value(window_start) AS window_start,
           any_value(window_end) AS window_end,
           min(CASE WHEN reason IS NOT NULL THEN lpad(CAST(page_no AS VARCHAR), 12, '0') || '|' || reason END) AS bad,
           count(*) AS distinct_pages
    FROM x GROUP BY fetch_id
),
fv AS (SELECT f.fetch_id, f.entity, f.window_start, f.window_end, t.pages, t.records,
       COALESCE(split_part(f.bad, '|', 2), CASE WHEN f.distinct_pages > 2000 THEN 'too_many_pages' END) IS NULL AS valid,
       COALESCE(split_part(f.bad, '|', 2), CASE WHEN f.distinct_pages > 2000 THEN 'too_many_pages' END) AS reason
FROM f JOIN totals t ON t.fetch_id = f.fetch_id
),
cfg AS (
    SELECT c.entity, c.position, COALESCE(s.last_synced_at, TIMESTAMP '2026-07-05 14:30:00' - INTERVAL 1 DAY) AS start_at
    FROM entity_config c LEFT JOIN sync_state s ON s.entity = c.entity
),
win AS (
    SELECT entity, position, ws AS window_start, least(ws + INTERVAL 1 DAY, TIMESTAMP '2026-07-05 14:30:00') AS window_end
    FROM cfg, LATERAL (SELECT unnest(generate_series(start_at, TIMESTAMP '2026-07-05 14:30:00' - INTERVAL 1 MICROSECOND,
                                                     INTERVAL 1 DAY)) AS ws)
    WHERE start_at < TIMESTAMP '2026-07-05 14:30:00'
),
st AS (
    SELECT w.*, EXISTS (SELECT 1 FROM fv WHERE fv.valid AND fv.entity = w.entity AND fv.window_start = w.window_start
                        AND fv.window_end = w.window_end) AS has_valid
    FROM win w
),
stop_at AS (
    SELECT min(lpad(CAST(position AS VARCHAR), 6, '0') || strftime(window_start, '%Y%m%d%H%M%S%f')) AS k
    FROM st WHERE NOT has_valid
),
landed_windows AS (
    SELECT st.* FROM st, stop_at
    WHERE st.has_valid AND (stop_at.k IS NULL
          OR lpad(CAST(st.position AS VARCHAR), 6, '0') || strftime(st.window_start, '%Y%m%d%H%M%S%f') < stop_at.k)
)
, completed AS (SELECT entity, max(window_end) AS new_end FROM landed_windows GROUP BY entity)
SELECT COALESCE(s.entity, c.entity) AS entity, COALESCE(c.new_end, s.last_synced_at) AS last_synced_at
FROM sync_state s FULL OUTER JOIN completed c ON c.entity = s.entity
