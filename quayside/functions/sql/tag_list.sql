-- A JSON list of tags, or a single tag as a list of one.
CASE json_type($1)
    WHEN 'ARRAY' THEN json_extract_string($1, '$[*]')
    WHEN 'VARCHAR' THEN [json_extract_string($1, '$')]
END
