-- The greatest version of each prefix.
SELECT
    snapshot_name[:-17] AS prefix,
    snapshot_name,
    snapshot_name[-15:] AS version,
    count(*) AS files,
    coalesce(sum(length(file_text)), 0)::BIGINT AS total_chars,
    max(modified_at) AS last_modified_at,
    count(*) OVER (PARTITION BY snapshot_name[:-17]) - 1 AS older_versions
FROM bronze_files
WHERE regexp_matches(snapshot_name, '_[0-9]{8}_[0-9]{6}$')
GROUP BY snapshot_name
QUALIFY snapshot_name = max(snapshot_name) OVER (PARTITION BY snapshot_name[:-17])
