-- uses: billing_by_month
SELECT workspace_id, month_start,
    sum(pre_tax_cost) AS pre_tax_cost, sum(usage_quantity) AS usage_quantity
FROM (
    SELECT DISTINCT workspace_id, capacity_name FROM workspaces JOIN capacities USING (capacity_id)
)
JOIN billing_by_month ON resource_name = capacity_name
GROUP BY ALL
