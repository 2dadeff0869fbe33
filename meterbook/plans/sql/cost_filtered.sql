-- uses: priced_rows
SELECT capacity_name, meter_key, coalesce(sum(compute_part), 0) AS compute_cost,
    coalesce(sum(storage_part), 0) AS storage_cost
FROM priced_rows
WHERE region_name = 'North Vale' AND provision_state = 'Active'
    AND usage_date BETWEEN DATE '2025-02-01' AND DATE '2025-03-31'
GROUP BY ALL
