-- uses: expanded_rows, billing_by_month
SELECT month_start, meter_key, sum(sum_cu) AS sum_cu, sum(sum_duration) AS sum_duration,
    sum(utilization_in_gb) AS utilization_in_gb, sum(static_storage_in_gb) AS static_storage_in_gb,
    sum(pre_tax_cost) AS pre_tax_cost, sum(usage_quantity) AS usage_quantity
FROM (
    SELECT * REPLACE (date_trunc('month', calendar_date)::DATE AS month_start) FROM expanded_rows
    UNION ALL BY NAME
    SELECT month_start, m.meter_key, pre_tax_cost, usage_quantity
    FROM billing_by_month b
    LEFT JOIN (SELECT DISTINCT meter_key FROM operation_meter_lookup) m ON m.meter_key = b.meter_key
)
GROUP BY ALL
