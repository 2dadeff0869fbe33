-- uses: storage_cost
WITH active AS (
    SELECT workspace_id, usage_ts::DATE AS active_on FROM usage_records WHERE sum_cu > 0
), paying AS (
    SELECT workspace_id, sum(gb_months) AS gb_months, sum(cost) AS storage_cost
    FROM storage_cost WHERE usage_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' GROUP BY 1
)
SELECT paying.*, last_active_date, (DATE '2025-04-30' - last_active_date)::INT AS idle_days
FROM paying
ANTI JOIN (
    SELECT * FROM active WHERE active_on BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
) USING (workspace_id)
LEFT JOIN (
    SELECT workspace_id, max(active_on) AS last_active_date
    FROM active WHERE active_on < DATE '2025-04-01' GROUP BY 1
) USING (workspace_id)
