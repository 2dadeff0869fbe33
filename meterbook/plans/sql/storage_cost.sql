-- uses: priced_rows
SELECT usage_date, capacity_name, workspace_id, meter_key,
    sum(gb_months) AS gb_months, max_rate AS rate, sum(row_cost) AS cost
FROM priced_rows
WHERE fact_name = 'storage'
GROUP BY ALL
