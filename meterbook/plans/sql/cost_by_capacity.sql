-- uses: priced_rows, capacity_billing
SELECT capacity_name,
    coalesce(sum(cu_hours), 0) AS cu_hours,
    coalesce(sum(compute_part), 0) AS compute_cost,
    coalesce(sum(storage_part), 0) AS storage_cost,
    coalesce(sum(row_cost), 0) AS total_cost,
    coalesce(any_value(billed), 0) AS billed_cost
FROM (SELECT DISTINCT capacity_name FROM capacities WHERE capacity_name IS NOT NULL)
LEFT JOIN priced_rows USING (capacity_name)
LEFT JOIN (SELECT capacity_name, sum(pre_tax_cost) AS billed FROM capacity_billing GROUP BY 1)
    USING (capacity_name)
GROUP BY capacity_name
