-- uses: expanded_rows, published_meters, capacity_billing
WITH rates AS (
    SELECT usage_date, capacity_name, meter_key, max(rate) AS plain,
        round(max(rate)::DECIMAL(38, 10), 4)::DOUBLE AS rounded
    FROM capacity_billing WHERE rate IS NOT NULL GROUP BY ALL
)
SELECT e.operation_key, e.month_start, e.meter_key, p.meter_key AS published_meter_key,
    sum(coalesce(sum_cu / 3600 * own.rounded, static_storage_in_gb / 30 * own.plain, 0)) AS cost,
    sum(coalesce(sum_cu / 3600 * pub.rounded, static_storage_in_gb / 30 * pub.plain, 0))
        AS published_cost
FROM expanded_rows e
LEFT JOIN published_meters p USING (operation_key)
LEFT JOIN rates own ON own.usage_date = e.usage_date AND own.capacity_name = e.capacity_name
    AND own.meter_key = e.meter_key
LEFT JOIN rates pub ON pub.usage_date = e.usage_date AND pub.capacity_name = e.capacity_name
    AND pub.meter_key = p.meter_key
WHERE e.operation_key IN (SELECT operation_key FROM operation_meter_lookup WHERE overridden)
    AND amount IS NOT NULL AND coalesce(own.plain, pub.plain) IS NOT NULL
GROUP BY ALL
