-- uses: item_cost
WITH daily AS (
    SELECT capacity_name, usage_date, sum(cost) AS day_cost,
        first(operation_key ORDER BY round(cost, 6) DESC, operation_key) AS top_operation_key
    FROM item_cost GROUP BY ALL
)
SELECT d.capacity_name, d.usage_date, d.day_cost, median(h.day_cost) AS baseline,
    d.day_cost / median(h.day_cost) AS spike_ratio, d.top_operation_key
FROM daily d
JOIN daily h ON h.capacity_name = d.capacity_name AND d.usage_date - h.usage_date BETWEEN 1 AND 28
GROUP BY d.capacity_name, d.usage_date, d.day_cost, d.top_operation_key
HAVING count(*) >= 14 AND baseline > 0 AND d.day_cost > 3 * baseline
