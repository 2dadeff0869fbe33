-- uses: billing_by_month, operation_meter_lookup
SELECT resource_name AS capacity_name, meter_key, month_start,
    sum(pre_tax_cost) AS pre_tax_cost, sum(usage_quantity) AS usage_quantity
FROM billing_by_month
WHERE meter_key IN (
    SELECT meter_key FROM operation_meter_lookup
    WHERE operation_key IN ('scriptrun', 'scripttimedrun', 'cubequery', 'depotwarmkeep')
) AND resource_name IN (
    SELECT capacity_name FROM capacities JOIN workspaces USING (capacity_id)
    WHERE provision_state = 'Dormant'
)
GROUP BY ALL
