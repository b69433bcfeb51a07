-- An ISO date or date and time without its offset; null for any other text.
CASE WHEN regexp_full_match(
        $1,
        '[\s\v]*\d{4}-\d\d-\d\d'
            || '([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?[\s\v]*')
    THEN try_cast(regexp_extract($1, '[\d-]{10}([T ][\d:.]+)?') AS TIMESTAMP)
END
