-- uses: metered_hours, rate_by_grain
SELECT h.*, r.usage_date AS rate_date, rounded_rate AS rate, cu_hours * rounded_rate AS cost
FROM metered_hours h
ASOF LEFT JOIN rate_by_grain r
    ON r.capacity_name = h.capacity_name AND r.meter_key = h.meter_key
    AND h.usage_date >= r.usage_date
