-- uses: consumed_rows, billing_daily, operation_meter_lookup
SELECT relationship, key_value, count(*) AS row_count
FROM (
    SELECT fact_name || '_date' AS relationship, usage_date::VARCHAR AS key_value
    FROM consumed_rows WHERE calendar_date IS NULL
    UNION ALL
    SELECT fact_name || '_workspace', capacity_workspace_key
    FROM consumed_rows
    ANTI JOIN workspaces w ON concat_ws('-', w.capacity_id, w.workspace_id) = capacity_workspace_key
    UNION ALL
    SELECT fact_name || '_capacity', capacity_id
    FROM consumed_rows ANTI JOIN capacities USING (capacity_id)
    UNION ALL
    SELECT fact_name || '_operation', operation_key
    FROM consumed_rows ANTI JOIN operation_meter_lookup USING (operation_key)
    UNION ALL
    SELECT 'billing_date', usage_date::VARCHAR
    FROM billing_daily WHERE year(usage_date) IS DISTINCT FROM 2025
    UNION ALL
    SELECT 'billing_capacity', resource_name
    FROM billing_daily ANTI JOIN capacities ON capacity_name = resource_name
    UNION ALL
    SELECT 'billing_meter', meter_key
    FROM billing_daily ANTI JOIN operation_meter_lookup USING (meter_key)
    UNION ALL
    SELECT 'workspace_capacity', capacity_id
    FROM workspaces ANTI JOIN capacities USING (capacity_id)
)
GROUP BY ALL
