-- uses: expanded_rows, rate_by_grain
SELECT workspace_id, capacity_id,
    CASE WHEN workspace_id IN (SELECT workspace_id FROM workspaces)
        THEN 'moved' ELSE 'unlisted' END AS situation,
    min(e.usage_date) AS first_date, max(e.usage_date) AS last_date,
    coalesce(sum(sum_cu / 3600 * rounded_rate), 0) AS compute_cost,
    coalesce(sum(static_storage_in_gb / 30 * max_rate), 0) AS storage_cost
FROM expanded_rows e
JOIN capacities c USING (capacity_id)
JOIN rate_by_grain r ON r.usage_date = e.usage_date AND r.meter_key = e.meter_key
    AND r.capacity_name = c.capacity_name
WHERE workspace_id IS NOT NULL AND amount IS NOT NULL AND NOT listed
GROUP BY workspace_id, capacity_id
