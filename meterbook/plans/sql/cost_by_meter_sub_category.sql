-- uses: metered_hours, capacity_billing
SELECT meter_sub_category, capacity_name, month_start,
    sum(cu_hours) AS cu_hours, sum(cu_hours * rate) AS cost
FROM metered_hours
JOIN (
    SELECT usage_date, month_start, capacity_name, meter_key, meter_sub_category,
        round(max(rate)::DECIMAL(38, 10), 4)::DOUBLE AS rate
    FROM capacity_billing WHERE rate IS NOT NULL GROUP BY ALL
) USING (usage_date, capacity_name, meter_key)
GROUP BY ALL
