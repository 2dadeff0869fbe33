-- uses: consumed_rows
SELECT usage_date, workspace_id, workspace_name, capacity_id, workload_kind,
    workload_operation_key, operation_name, sum(utilization_in_gb) AS utilization_in_gb,
    sum(static_storage_in_gb) AS static_storage_in_gb, capacity_workspace_key, operation_key
FROM consumed_rows r
GROUP BY ALL
HAVING count(r.utilization_in_gb) + count(r.static_storage_in_gb) > 0
