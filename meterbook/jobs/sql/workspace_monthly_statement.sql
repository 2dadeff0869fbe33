-- uses: priced_rows
WITH monthly AS (
    SELECT workspace_id, month_start,
        coalesce(sum(cu_hours), 0) AS cu_hours, coalesce(sum(compute_part), 0) AS compute_cost,
        coalesce(sum(gb_months), 0) AS gb_months, coalesce(sum(storage_part), 0) AS storage_cost,
        sum(row_cost) AS total_cost
    FROM priced_rows GROUP BY ALL
)
SELECT m.*, p.total_cost AS previous_total
FROM monthly m
LEFT JOIN monthly p
    ON p.workspace_id = m.workspace_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
