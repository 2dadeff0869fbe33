-- uses: dated_lines
SELECT line_date AS usage_date, resource_id, meter, resource_guid, meter_sub_category, currency,
    sum(pre_tax_cost::DECIMAL(38, 12))::DOUBLE AS pre_tax_cost,
    sum(usage_quantity::DECIMAL(38, 12))::DOUBLE AS usage_quantity,
    string_split(resource_id, '/')[9] AS resource_name,
    lower(regexp_replace(meter, '[^a-zA-Z]', '', 'g')) AS meter_key,
    sum(pre_tax_cost::DECIMAL(38, 12))::DOUBLE
        / nullif(sum(usage_quantity::DECIMAL(38, 12))::DOUBLE, 0) AS rate
FROM dated_lines
GROUP BY line_date, resource_id, meter, resource_guid, meter_sub_category, currency
