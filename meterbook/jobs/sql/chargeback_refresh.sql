-- uses: billing_ingest, loaded_consumption, capacity_snapshot, workspace_snapshot, merged_mapping
WITH named AS (
    SELECT capacity_id, min(capacity_name) AS capacity_name FROM capacity_snapshot GROUP BY 1
), meters AS (
    SELECT operation_key, min(meter_key) AS meter_key
    FROM merged_mapping WHERE meter_key <> '' GROUP BY 1
), rates AS (
    SELECT usage_date, resource_name AS capacity_name, meter_key, max(rate) AS max_rate,
        round(max(rate)::DECIMAL(38, 10), 4)::DOUBLE AS rounded_rate
    FROM billing_ingest WHERE rate IS NOT NULL GROUP BY ALL
)
SELECT capacity_name, date_trunc('month', usage_date)::DATE AS month_start,
    coalesce(sum(sum_cu / 3600 * rounded_rate), 0) AS compute_cost,
    coalesce(sum(static_storage_in_gb / 30 * max_rate), 0) AS storage_cost,
    compute_cost + storage_cost AS total_cost
FROM loaded_consumption
SEMI JOIN workspace_snapshot USING (workspace_id, capacity_id)
JOIN named USING (capacity_id)
JOIN meters USING (operation_key)
JOIN rates USING (usage_date, capacity_name, meter_key)
WHERE schedule = 'ingest' AND coalesce(sum_cu, static_storage_in_gb) IS NOT NULL
GROUP BY 1, 2
