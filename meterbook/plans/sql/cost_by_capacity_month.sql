-- uses: priced_rows
SELECT capacity_name, month_start, coalesce(sum(compute_part), 0) AS compute_cost,
    coalesce(sum(storage_part), 0) AS storage_cost, sum(row_cost) AS total_cost
FROM priced_rows
GROUP BY ALL
