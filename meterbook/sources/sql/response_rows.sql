-- The rows of usable responses that have one cell per column.
-- uses: parsed_responses
SELECT response_id, fetched_at, row_index, column_names,
    json_extract_string(json_row, '$[*]') AS cells
FROM (
    SELECT response_id, fetched_at, column_names, unnest(json_rows) AS json_row,
        (generate_subscripts(json_rows, 1) - 1)::INT AS row_index
    FROM parsed_responses
)
WHERE json_type(json_row) = 'ARRAY' AND json_array_length(json_row) = len(column_names)
