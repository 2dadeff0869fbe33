-- uses: priced_usage
SELECT attribute_name, attribute_value, sum(cu_hours) AS cu_hours, sum(row_cost) AS cost,
    sum(row_cost) / nullif((SELECT sum(row_cost) FROM priced_usage), 0) AS share
FROM (
    SELECT cu_hours, row_cost,
        unnest(['meter', 'operation', 'item', 'item_kind', 'region', 'sku', 'month'])
            AS attribute_name,
        unnest([meter_key, operation_key, item_name, item_kind, region_name, sku,
            strftime(usage_date, '%Y-%m')]) AS attribute_value
    FROM priced_usage
)
GROUP BY attribute_name, attribute_value
