-- The greatest snapshot name of each entity.
SELECT split_part(snapshot_name, '_', 1) AS entity, max(snapshot_name) AS snapshot_name
FROM bronze_files
WHERE regexp_matches(snapshot_name, '^(products|shipments|inventory)_raw_')
GROUP BY 1
