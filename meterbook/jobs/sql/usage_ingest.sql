-- uses: loaded_consumption
SELECT usage_date, workspace_id, workspace_name, capacity_id, item_kind, item_name, operation_name,
    sum_cu, sum_duration, capacity_workspace_key, operation_key
FROM loaded_consumption
WHERE schedule = 'ingest' AND fact_name = 'usage'
