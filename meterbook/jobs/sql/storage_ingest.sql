-- uses: loaded_consumption
SELECT usage_date, workspace_id, workspace_name, capacity_id, workload_kind,
    workload_operation_key, operation_name, utilization_in_gb, static_storage_in_gb,
    capacity_workspace_key, operation_key
FROM loaded_consumption
WHERE schedule = 'ingest' AND fact_name = 'storage'
