-- A finite decimal number; null for any other text.
CASE WHEN regexp_full_match($1, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        AND isfinite(try_cast($1 AS DOUBLE))
    THEN try_cast($1 AS DOUBLE)
END
