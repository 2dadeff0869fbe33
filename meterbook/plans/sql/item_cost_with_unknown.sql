-- uses: expanded_rows, billing_expanded
WITH rates AS (
    SELECT calendar_date, capacity_name, meter_key, billed_meter_key,
        round(max(rate)::DECIMAL(38, 10), 4)::DOUBLE AS rate
    FROM billing_expanded WHERE rate IS NOT NULL GROUP BY ALL
), used AS (
    SELECT calendar_date, capacity_name, meter_key, operation_key, sum(sum_cu) / 3600 AS cu_hours
    FROM expanded_rows WHERE sum_cu IS NOT NULL GROUP BY ALL
)
SELECT u.calendar_date, u.capacity_name, u.meter_key, billed_meter_key, operation_key,
    cu_hours, rate, cu_hours * rate AS cost
FROM used u
JOIN rates r ON r.calendar_date IS NOT DISTINCT FROM u.calendar_date
    AND r.capacity_name IS NOT DISTINCT FROM u.capacity_name
    AND r.meter_key IS NOT DISTINCT FROM u.meter_key
