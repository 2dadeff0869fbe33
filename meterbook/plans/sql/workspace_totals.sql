-- uses: consumed_rows
SELECT w.workspace_id, w.capacity_id, w.workspace_name,
    sum(sum_cu) AS sum_cu, sum(sum_duration) AS sum_duration,
    sum(utilization_in_gb) AS utilization_in_gb, sum(static_storage_in_gb) AS static_storage_in_gb
FROM consumed_rows r
LEFT JOIN (SELECT DISTINCT * FROM workspaces) w
    ON w.workspace_id = r.workspace_id AND w.capacity_id IS NOT DISTINCT FROM r.capacity_id
GROUP BY ALL
