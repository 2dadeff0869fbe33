-- uses: parsed_responses
SELECT response_id, outcome, len(column_names)::INT AS column_count,
    len(json_rows)::INT AS row_count,
    len(list_filter(
        json_rows, lambda r: json_type(r) IS DISTINCT FROM 'ARRAY'
            OR json_array_length(r) <> len(column_names)
    ))::INT AS bad_rows,
    next_link
FROM parsed_responses
