-- sync_windows: one-day windows from each checkpoint to 2026-07-05 14:30.
WITH cfg AS (
    SELECT c.entity, COALESCE(s.last_synced_at, TIMESTAMP '2026-07-05 14:30:00' - INTERVAL 1 DAY) AS start_at
    FROM entity_config c LEFT JOIN sync_state s ON s.entity = c.entity
)
SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY ws) AS INTEGER) AS window_no,
       ws AS window_start, least(ws + INTERVAL 1 DAY, TIMESTAMP '2026-07-05 14:30:00') AS window_end
FROM cfg, LATERAL (SELECT unnest(generate_series(start_at, TIMESTAMP '2026-07-05 14:30:00' - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS ws)
WHERE start_at < TIMESTAMP '2026-07-05 14:30:00'
