-- landing_volume_daily: rows and landings per entity and window.
SELECT entity, window_start, max(window_end) AS window_end, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT CAST(pulled_at AS DATE)) AS BIGINT) AS landings,
       CAST(count(*) FILTER (WHERE record_updated_at IS NULL) AS BIGINT) AS null_update_times
FROM bronze_events GROUP BY entity, window_start
