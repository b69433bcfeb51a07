-- A two-decimal amount as whole hundredths.
round($1 * 100)::BIGINT
