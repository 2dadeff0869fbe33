-- uses: item_cost, expanded_rows, dated_lines
WITH early_billing AS (
    SELECT line_date AS usage_date, string_split(resource_id, '/')[9] AS capacity_name,
        lower(regexp_replace(meter, '[^a-zA-Z]', '', 'g')) AS meter_key,
        sum(pre_tax_cost) / nullif(sum(usage_quantity::DECIMAL(38, 12))::DOUBLE, 0) AS rate
    FROM dated_lines WHERE landed_at < TIMESTAMP '2025-03-01'
    GROUP BY line_date, resource_id, meter, resource_guid, meter_sub_category, currency
), early_rates AS (
    SELECT usage_date, capacity_name, meter_key,
        round(max(rate)::DECIMAL(38, 10), 4)::DOUBLE AS rounded_rate
    FROM early_billing WHERE rate IS NOT NULL GROUP BY ALL
), early_cost AS (
    SELECT usage_date, capacity_name, meter_key, operation_key,
        sum(sum_cu / 3600 * rounded_rate) AS old_cost
    FROM expanded_rows JOIN early_rates USING (usage_date, capacity_name, meter_key)
    WHERE sum_cu IS NOT NULL AND calendar_date IS NOT NULL AND landed_at < TIMESTAMP '2025-03-01'
    GROUP BY ALL
)
SELECT usage_date, capacity_name, meter_key, operation_key, old_cost, cost AS new_cost
FROM early_cost
FULL JOIN item_cost USING (usage_date, capacity_name, meter_key, operation_key)
