-- uses: priced_usage
SELECT usage_date, capacity_name, meter_key, operation_key,
    sum(cu_hours) AS cu_hours, rounded_rate AS rate, sum(row_cost) AS cost
FROM priced_usage
GROUP BY ALL
