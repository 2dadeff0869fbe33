-- The daily usage and storage rows that each scheduled run appends.
-- uses: consumed_rows, load_windows
SELECT schedule, fact_name, run_day, usage_date, workspace_id, workspace_name, capacity_id,
    item_kind, item_name, workload_kind, workload_operation_key, operation_name,
    capacity_workspace_key, operation_key, sum(sum_cu) AS sum_cu, sum(sum_duration) AS sum_duration,
    sum(utilization_in_gb) AS utilization_in_gb, sum(static_storage_in_gb) AS static_storage_in_gb
FROM consumed_rows r
JOIN load_windows USING (fact_name)
WHERE usage_date > mark AND usage_date <= through_day AND landed_at::DATE <= run_day
GROUP BY ALL
HAVING count(coalesce(r.sum_cu, r.sum_duration, r.utilization_in_gb, r.static_storage_in_gb)) > 0
