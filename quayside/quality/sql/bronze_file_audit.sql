-- The state of each landed file and of its snapshot.
SELECT
    file_id, snapshot_name,
    CASE
        WHEN file_text IS NULL THEN 'missing'
        WHEN items IS NULL THEN 'bad'
        WHEN len(items) = 0 THEN 'empty'
        ELSE 'ok'
    END AS file_state,
    coalesce(len(items), 0) AS records,
    coalesce(length(file_text), 0) AS chars,
    max(records) OVER files > 0 AND bool_and(items IS NOT NULL) OVER files AS snapshot_usable
FROM {{ parsed_files }}
WINDOW files AS (PARTITION BY snapshot_name)
