WITH daily AS (
    SELECT capacity_id, usage_ts::DATE AS usage_date, sum(sum_cu) / 3600 AS used
    FROM usage_records
    WHERE capacity_id IS NOT NULL AND sum_cu IS NOT NULL
        AND usage_ts::DATE <= DATE '2025-04-30'
    GROUP BY ALL
), qualified AS (
    SELECT capacity_id, min(usage_date) AS first_used,
        sum(used) FILTER (month(usage_date) = 3) / 31 AS baseline_hours
    FROM daily GROUP BY 1 HAVING count(*) FILTER (month(usage_date) = 3) >= 14
), every_day AS (
    SELECT *,
        unnest(generate_series(first_used, DATE '2025-04-30', INTERVAL 1 DAY))::DATE AS usage_date
    FROM qualified
), filled AS (
    SELECT *, isodow(usage_date) > 5 AS weekend, coalesce(used, 0) AS actual_hours
    FROM every_day LEFT JOIN daily USING (capacity_id, usage_date)
), earlier AS (
    SELECT *, pow(0.5, (DATE '2025-04-01' - usage_date) / 28) AS weight
    FROM filled WHERE usage_date < DATE '2025-04-01'
), upper_halves AS (
    SELECT * FROM earlier
    QUALIFY 2 * sum(weight) OVER (PARTITION BY capacity_id, weekend ORDER BY actual_hours)
        >= sum(weight) OVER (PARTITION BY capacity_id, weekend)
)
SELECT capacity_id, usage_date, forecast_hours, actual_hours, baseline_hours
FROM filled
JOIN (
    SELECT capacity_id, weekend, greatest(min(actual_hours), 0) AS forecast_hours
    FROM upper_halves GROUP BY ALL
) USING (capacity_id, weekend)
WHERE usage_date >= DATE '2025-04-01'
