-- Each vendor page once, with the reason for rejecting it, if any.
SELECT DISTINCT response_id, symbol, http_status, body,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_array_length(body, '$.results'), 0) = 0 THEN 'no_results'
    END AS reason
FROM bar_responses
