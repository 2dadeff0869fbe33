-- uses: expanded_rows
SELECT workspace_id, capacity_id, workload_kind, usage_ts, static_storage_in_gb, operation_key,
    calendar_date, month(calendar_date)::INT AS calendar_month, listed_name, provision_state,
    capacity_name, region_name, sku, meter_key
FROM expanded_rows
WHERE fact_name = 'storage'
