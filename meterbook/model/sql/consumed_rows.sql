-- Usage and storage records in one list. `amount` is the one that is charged.
SELECT *,
    usage_ts::DATE AS usage_date,
    CASE WHEN year(usage_ts) = 2025 THEN usage_ts::DATE END AS calendar_date,
    date_trunc('month', usage_ts)::DATE AS month_start,
    concat_ws('-', capacity_id, workspace_id) AS capacity_workspace_key,
    lower(regexp_replace(operation_name, '[^a-zA-Z]', '', 'g')) AS operation_key
FROM (
    SELECT 'usage' AS fact_name, sum_cu AS amount, * FROM usage_records
    UNION ALL BY NAME
    SELECT 'storage' AS fact_name, static_storage_in_gb AS amount, * FROM storage_records
)
