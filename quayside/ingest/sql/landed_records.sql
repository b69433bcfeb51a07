-- Every record of a readable file, as JSON.
SELECT *, row_number() OVER (ORDER BY file_id, item_no) AS record_no
FROM (
    SELECT
        file_id, generate_subscripts(items, 1)::INT AS item_no, snapshot_name, unnest(items) AS item
    FROM {{ parsed_files }}
)
