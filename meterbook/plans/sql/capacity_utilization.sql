-- uses: consumed_rows, sized_capacities
WITH hourly AS (
    SELECT capacity_id, month_start, units, usage_date, hour(usage_ts), sum(sum_cu) AS used
    FROM consumed_rows JOIN sized_capacities USING (capacity_id)
    WHERE usage_ts IS NOT NULL AND sum_cu IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT capacity_id, month_start, units, sum(used) / (units * 86400) AS day_load,
        max(used) / (units * 3600) AS hour_load
    FROM hourly GROUP BY capacity_id, month_start, units, usage_date
)
SELECT capacity_id, month_start, units, count(*)::INT AS active_days,
    count(*) FILTER (day_load > 1)::INT AS overloaded_days,
    sum(day_load) / day(last_day(month_start)) AS mean_load,
    max(day_load) AS peak_day_load, max(hour_load) AS peak_hour_load
FROM daily
GROUP BY capacity_id, month_start, units
