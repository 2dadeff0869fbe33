-- The default context: the first quarter per region, workspace state and month.
-- uses: priced_rows, billing_by_month
WITH parts AS (
    SELECT region_name, provision_state, month_start, compute_part, storage_part FROM priced_rows
    UNION ALL BY NAME
    SELECT c.region_name, e.provision_state, e.month_start,
        e.sum_cu / 3600 * r.rounded_rate AS recorded_part
    FROM expanded_rows e
    JOIN capacities c USING (capacity_id)
    JOIN rate_by_grain r ON r.usage_date = e.usage_date AND r.meter_key = e.meter_key
        AND r.capacity_name = c.capacity_name
    WHERE e.sum_cu IS NOT NULL
    UNION ALL BY NAME
    SELECT region_name, provision_state, month_start, pre_tax_cost
    FROM billing_by_month
    LEFT JOIN (
        SELECT DISTINCT capacity_name, region_name, provision_state
        FROM capacities LEFT JOIN workspaces USING (capacity_id)
    ) ON capacity_name = resource_name
)
SELECT region_name, provision_state, month_start, sum(compute_part) AS compute_cost,
    sum(recorded_part) AS recorded_compute_cost, sum(storage_part) AS storage_cost,
    sum(pre_tax_cost) AS billed_cost
FROM parts
WHERE month(month_start) <= 3
GROUP BY ALL
