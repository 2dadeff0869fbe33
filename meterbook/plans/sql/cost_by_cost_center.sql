-- uses: priced_rows, workspace_snapshot
SELECT cost_center, month_start, count(DISTINCT workspace_id) AS workspace_count,
    coalesce(sum(compute_part), 0) AS compute_cost, coalesce(sum(storage_part), 0) AS storage_cost,
    sum(row_cost) AS total_cost
FROM priced_rows
LEFT JOIN (
    SELECT workspace_id, min(cost_center) AS cost_center FROM workspace_snapshot GROUP BY ALL
) USING (workspace_id)
GROUP BY ALL
