-- uses: billing_by_month, operation_meter_lookup
SELECT operation_key, month_start, meter_key, sum(pre_tax_cost) AS pre_tax_cost,
    sum(usage_quantity) AS usage_quantity, sharing_operations
FROM (
    SELECT *, count(*) OVER (PARTITION BY meter_key) AS sharing_operations
    FROM operation_meter_lookup
)
JOIN billing_by_month USING (meter_key)
GROUP BY ALL
