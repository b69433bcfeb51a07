-- Each response once, with the elements of its products array if it is usable.
SELECT
    response_id, run_id, category, page,
    coalesce(http_status < 400, false) AS http_ok,
    CASE WHEN http_status < 400 AND json_valid(body) THEN
        if(json_type(body, '$.products') = 'ARRAY', json_extract(body, '$.products[*]'), NULL)
    END AS products
FROM (SELECT DISTINCT * FROM search_responses)
