-- The nearest approved name for each unlisted one, by trying them all. DuckDB measures distance
-- in bytes, so each of up to 26 characters beyond ASCII first becomes a capital letter.
WITH unlisted AS (
    SELECT supplier, count(*) AS shipment_rows, {{ normal_name(supplier) }} AS name
    FROM {{ clean_shipments }} ANTI JOIN known_suppliers USING (supplier)
    WHERE supplier <> 'Unknown'
    GROUP BY supplier
), approved AS (
    SELECT supplier, {{ normal_name(supplier) }} AS name FROM known_suppliers
), pairs AS (
    SELECT
        u.supplier,
        a.supplier AS matched_supplier,
        list_distinct(regexp_extract_all(u.name || a.name, '[^\x00-\x7f]')) AS beyond_ascii,
        coalesce(array_to_string(beyond_ascii, ''), '') AS wide,
        levenshtein(
            translate(u.name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(a.name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        )::INT AS edit_distance
    FROM unlisted AS u JOIN approved AS a ON abs(length(u.name) - length(a.name)) <= 2
)
SELECT supplier, shipment_rows, matched_supplier, edit_distance
FROM unlisted LEFT JOIN (FROM pairs WHERE edit_distance <= 2) USING (supplier)
QUALIFY row_number() OVER (PARTITION BY supplier ORDER BY edit_distance, matched_supplier) = 1
