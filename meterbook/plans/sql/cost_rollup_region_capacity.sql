-- uses: priced_rows
SELECT (grouping(region_name) + grouping(capacity_name))::INT AS rollup_level,
    region_name, capacity_name, coalesce(sum(compute_part), 0) AS compute_cost,
    coalesce(sum(storage_part), 0) AS storage_cost, coalesce(sum(row_cost), 0) AS total_cost
FROM priced_rows
GROUP BY ROLLUP (region_name, capacity_name)
