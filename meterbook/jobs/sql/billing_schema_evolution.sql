-- uses: response_rows
SELECT column_name, date_trunc('month', min(fetched_at))::DATE AS first_month,
    count(cells[list_position(column_names, column_name)]) AS filled_rows,
    (SELECT count(*) FROM response_rows) - filled_rows AS null_rows
FROM (SELECT *, unnest(list_distinct(column_names)) AS column_name FROM response_rows)
GROUP BY column_name
