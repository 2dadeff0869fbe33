-- Every response with its outcome and, if it is usable, its result.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM billing_responses
), judged AS (
    SELECT *, CASE
        WHEN http_status <> 200 THEN 'refused'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document, '$.properties.columns') IS DISTINCT FROM 'ARRAY'
            OR json_type(document, '$.properties.rows') IS DISTINCT FROM 'ARRAY' THEN 'no_result'
        WHEN json_array_length(document, '$.properties.rows') = 0 THEN 'empty'
        ELSE 'ok' END AS outcome,
        CASE WHEN outcome IN ('ok', 'empty') THEN document END AS usable
    FROM documents
)
SELECT response_id, fetched_at, request_link, outcome,
    list_transform(
        json_extract(usable, '$.properties.columns[*]'), lambda c: json_extract_string(c, '$.name')
    ) AS column_names,
    json_extract(usable, '$.properties.rows[*]') AS json_rows,
    json_extract_string(usable, '$.properties.nextLink') AS next_link
FROM judged
