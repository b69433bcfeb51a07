-- A name with ASCII letters in lower case and single spaces between its words.
trim(regexp_replace({{ ascii_lower($1) }}, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ')
