-- A profile of every text column of the raw tables, for tables that have rows.
WITH frequencies AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM (
        FROM {{ text_cells_of(products_raw) }}
        UNION ALL FROM {{ text_cells_of(shipments_raw) }}
        UNION ALL FROM {{ text_cells_of(inventory_raw) }}
    )
    GROUP BY ALL
)
SELECT
    table_name, column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER ({{ stripped(cell) }} = ''), 0)::BIGINT AS blank_count,
    count(cell) AS distinct_count,
    max(length(cell)) AS max_chars,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY table_name, column_name
