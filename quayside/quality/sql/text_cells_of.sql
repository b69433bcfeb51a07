-- Every text value of a table, with the name of its column.
SELECT '$1' AS table_name, column_name, cell
FROM (SELECT COLUMNS(lambda name: name <> 'record_no' AND name NOT LIKE '%_tags') FROM $1)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
