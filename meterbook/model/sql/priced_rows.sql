-- Every usage and storage record that gets a cost.
-- uses: expanded_rows, rate_by_grain
SELECT *,
    sum_cu / 3600 AS cu_hours,
    static_storage_in_gb / 30 AS gb_months,
    sum_cu / 3600 * rounded_rate AS compute_part,
    static_storage_in_gb / 30 * max_rate AS storage_part,
    coalesce(compute_part, storage_part) AS row_cost
FROM expanded_rows
JOIN rate_by_grain USING (usage_date, capacity_name, meter_key)
WHERE amount IS NOT NULL
