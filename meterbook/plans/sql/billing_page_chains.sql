-- uses: parsed_responses
WITH RECURSIVE usable AS (
    SELECT response_id, request_link, next_link, len(json_rows) AS own_rows
    FROM parsed_responses WHERE outcome IN ('ok', 'empty')
), answers AS (
    SELECT * FROM usable QUALIFY response_id = min(response_id) OVER (PARTITION BY request_link)
), walks AS (
    SELECT [response_id] AS visited, next_link, own_rows AS row_count
    FROM usable WHERE request_link IS NULL
    UNION ALL
    SELECT list_append(visited, a.response_id), a.next_link, row_count + a.own_rows
    FROM walks w JOIN answers a ON a.request_link = w.next_link
    WHERE NOT list_contains(visited, a.response_id)
)
SELECT visited[1] AS first_response_id, visited[-1] AS last_response_id,
    len(visited) AS page_count, row_count, next_link IS NULL AS complete
FROM walks
QUALIFY page_count = max(page_count) OVER (PARTITION BY first_response_id)
