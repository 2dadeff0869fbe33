-- uses: billing_daily, operation_meter_lookup
SELECT usage_date, resource_id, meter, resource_guid, meter_sub_category, currency, pre_tax_cost,
    rate, b.meter_key AS billed_meter_key,
    CASE WHEN year(usage_date) = 2025 THEN usage_date END AS calendar_date,
    capacity_id, capacity_name, region_name, m.meter_key
FROM billing_daily b
LEFT JOIN (
    SELECT * FROM capacities
    QUALIFY capacity_id = min(capacity_id) OVER (PARTITION BY capacity_name)
) ON capacity_name = resource_name
LEFT JOIN (SELECT DISTINCT meter_key FROM operation_meter_lookup) m ON m.meter_key = b.meter_key
