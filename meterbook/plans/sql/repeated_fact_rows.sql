SELECT fact_name, landed_at::DATE AS landed_date, count(*) AS row_count,
    count(*) FILTER (delivery > 1) AS surplus_rows,
    coalesce(sum(amount) FILTER (delivery > 1), 0) AS surplus_amount
FROM (
    SELECT 'usage' AS fact_name, landed_at, sum_cu AS amount, row_number() OVER (
        PARTITION BY workspace_id, workspace_name, capacity_id, item_kind, item_name,
            operation_name, usage_ts, sum_cu, sum_duration
        ORDER BY landed_at
    ) AS delivery
    FROM usage_records
    UNION ALL
    SELECT 'storage', landed_at, static_storage_in_gb, row_number() OVER (
        PARTITION BY workspace_id, workspace_name, capacity_id, workload_kind,
            workload_operation_key, operation_name, usage_ts, utilization_in_gb,
            static_storage_in_gb
        ORDER BY landed_at
    )
    FROM storage_records
    UNION ALL
    SELECT 'billing', landed_at, pre_tax_cost, row_number() OVER (
        PARTITION BY resource_id, subscription_id, resource_type, meter, resource_guid,
            meter_sub_category, usage_date, pre_tax_cost, usage_quantity, currency
        ORDER BY landed_at
    )
    FROM cost_lines
)
GROUP BY ALL
