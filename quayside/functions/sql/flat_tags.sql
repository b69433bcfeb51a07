-- The non-null tags of a list, joined by commas.
coalesce(list_aggregate($1, 'string_agg', ', '), '')
