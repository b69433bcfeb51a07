-- A number without its fraction; 0 if there is none or it needs more than 64 bits.
coalesce(try_cast(trunc({{ finite_number($1) }}) AS BIGINT), 0)
