-- uses: priced_usage
WITH monthly AS (
    SELECT capacity_name, meter_key, month_start, sum(cu_hours) AS used, sum(row_cost) AS cost
    FROM priced_usage GROUP BY ALL HAVING sum(cu_hours) > 0 AND sum(row_cost) > 0
)
SELECT m.capacity_name, m.meter_key, m.month_start, m.cost, p.cost AS previous_cost,
    m.used / p.used AS volume_index, (m.cost / m.used) / (p.cost / p.used) AS price_index,
    m.used * p.cost / p.used AS cost_at_old_price
FROM monthly m
JOIN monthly p ON p.capacity_name = m.capacity_name AND p.meter_key = m.meter_key
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
