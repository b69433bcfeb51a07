-- Each landed file, with its records if it is one JSON array of objects.
SELECT
    * EXCLUDE (elements),
    CASE WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0
        THEN elements
    END AS items
FROM (
    SELECT
        *,
        CASE WHEN json_valid(file_text) THEN
            CASE WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]') END
        END AS elements
    FROM bronze_files
)
