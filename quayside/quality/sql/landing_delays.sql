-- The records by the whole days between their extraction and the start of their run.
SELECT
    entity,
    CASE
        WHEN waited IS NULL THEN 'unreadable'
        WHEN waited < -86400000000 THEN 'impossible'
        WHEN waited < 86400000000 THEN 'on_time'
        ELSE 'late'
    END AS timing,
    if(waited >= -86400000000, greatest(waited, 0) // 86400000000, NULL) AS days_late,
    count(*) AS records,
    max(run_id) AS last_run_id
FROM (
    SELECT
        *,
        epoch_us(try_strptime(run_id, '%Y%m%d_%H%M%S'))
            - epoch_us({{ iso_timestamp(extracted_at) }}) AS waited
    FROM (
        SELECT 'shipments' AS entity, run_id, extracted_at FROM shipments_raw
        UNION ALL SELECT 'inventory', run_id, extracted_at FROM inventory_raw
    )
)
GROUP BY ALL
