-- The JSON types of each field of an entity in each of its snapshots.
WITH items AS (
    SELECT *, split_part(snapshot_name, '_', 1) AS entity
    FROM {{ landed_records }}
    WHERE regexp_matches(snapshot_name, '^(products|shipments|inventory)_raw_')
), members AS (
    SELECT entity, snapshot_name, field, json_type(item, '/' || field) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(item))) AS field FROM items)
), sizes AS (
    SELECT entity, snapshot_name, count(*) AS records FROM items GROUP BY ALL
)
SELECT
    snapshot_name, field, entity, records,
    records - count(kind) AS absent_count,
    count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) FILTER (kind = 'VARCHAR') AS string_count,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
    count(*) FILTER (kind = 'ARRAY') AS array_count,
    count(*) FILTER (kind IN ('BOOLEAN', 'OBJECT')) AS other_count
FROM sizes
JOIN (SELECT DISTINCT entity, field FROM members) USING (entity)
LEFT JOIN members USING (entity, snapshot_name, field)
GROUP BY snapshot_name, field, entity, records
