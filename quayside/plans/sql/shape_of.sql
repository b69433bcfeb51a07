-- A table's name, row count and sorted column names, in upper case.
SELECT
    upper('$1') AS table_name,
    (SELECT count(*) FROM $1) AS row_count,
    string_agg(upper(column_name), ',' ORDER BY upper(column_name)) AS column_names
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM $1) ON COLUMNS(*) INTO NAME column_name VALUE filled)
