-- uses: html_table_cells
WITH headings AS (
    SELECT page_id, table_index, replace(lower(cell_text), ' ', '_') AS heading,
        min(cell_index) AS cell_index
    FROM html_table_cells WHERE row_index = 0 GROUP BY ALL
)
SELECT page_id, table_index, row_index,
    min(cell_text) FILTER (heading = 'operation') AS operation_name,
    min(cell_text) FILTER (heading = 'billing_meter') AS billing_meter,
    min(cell_text) FILTER (heading = 'description') AS description,
    min(cell_text) FILTER (heading = 'item') AS item_kind,
    min(cell_text) FILTER (heading = 'type') AS operation_type
FROM html_table_cells
LEFT JOIN headings USING (page_id, table_index, cell_index)
WHERE row_index > 0
GROUP BY ALL
