-- uses: priced_rows, capacity_billing
WITH blended_rates AS (
    SELECT usage_date, capacity_name, meter_key,
        sum(pre_tax_cost) / nullif(sum(usage_quantity::DECIMAL(38, 12)), 0) AS mean_rate
    FROM capacity_billing
    WHERE rate IS NOT NULL
    GROUP BY ALL
)
SELECT capacity_name, month_start, meter_key, sum(row_cost) AS cost,
    sum(coalesce(
        cu_hours * round(coalesce(mean_rate, max_rate)::DECIMAL(38, 10), 4)::DOUBLE,
        gb_months * coalesce(mean_rate, max_rate)
    )) AS blended_cost,
    cost - blended_cost AS premium
FROM priced_rows
JOIN blended_rates USING (usage_date, capacity_name, meter_key)
GROUP BY capacity_name, month_start, meter_key
