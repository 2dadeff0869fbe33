-- uses: expanded_rows, rate_by_grain
SELECT fact_name, reason, capacity_id, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT fact_name, e.capacity_id, amount, CASE
        WHEN amount IS NULL THEN 'amount'
        WHEN calendar_date IS NULL THEN 'date'
        WHEN c.capacity_name IS NULL THEN 'capacity'
        WHEN NOT listed THEN 'workspace'
        WHEN meter_key IS NULL THEN 'operation'
        WHEN max_rate IS NULL THEN 'rate' END AS reason
    FROM expanded_rows e
    LEFT JOIN rate_by_grain USING (usage_date, capacity_name, meter_key)
    LEFT JOIN capacities c ON c.capacity_id = e.capacity_id
)
WHERE reason IS NOT NULL
GROUP BY ALL
