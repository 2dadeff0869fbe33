-- uses: priced_rows, expanded_rows, dated_lines
WITH known_billing AS (
    SELECT line_date AS usage_date, string_split(resource_id, '/')[9] AS capacity_name,
        lower(regexp_replace(meter, '[^a-zA-Z]', '', 'g')) AS meter_key,
        sum(pre_tax_cost) / nullif(sum(usage_quantity::DECIMAL(38, 12))::DOUBLE, 0) AS rate
    FROM dated_lines WHERE landed_at::DATE <= DATE '2025-04-02'
    GROUP BY line_date, resource_id, meter, resource_guid, meter_sub_category, currency
), known_rates AS (
    SELECT usage_date, capacity_name, meter_key, max(rate) AS max_rate,
        round(max(rate)::DECIMAL(38, 10), 4)::DOUBLE AS rounded_rate
    FROM known_billing WHERE rate IS NOT NULL GROUP BY ALL
), issued AS (
    SELECT workspace_id, month_start,
        sum(coalesce(sum_cu / 3600 * rounded_rate, static_storage_in_gb / 30 * max_rate)) AS was
    FROM expanded_rows JOIN known_rates USING (usage_date, capacity_name, meter_key)
    WHERE amount IS NOT NULL AND calendar_date < DATE '2025-04-01'
        AND landed_at::DATE <= DATE '2025-04-02'
    GROUP BY ALL
), today AS (
    SELECT workspace_id, month_start, sum(row_cost) AS now
    FROM priced_rows WHERE month_start < DATE '2025-04-01'
    GROUP BY ALL
)
SELECT workspace_id, month_start, coalesce(was, 0) AS issued_total,
    coalesce(now, 0) AS current_total, current_total - issued_total AS adjustment
FROM issued FULL JOIN today USING (workspace_id, month_start)
WHERE abs(adjustment) >= 0.005
