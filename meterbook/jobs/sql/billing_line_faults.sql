-- uses: dated_lines
SELECT subscription_id, resource_id, meter, usage_date, pre_tax_cost, usage_quantity, landed_at,
    concat_ws(',',
        CASE WHEN line_date IS NULL THEN 'date' END,
        CASE WHEN resource_id IS NULL OR len(string_split(resource_id, '/')) < 9 THEN 'path' END,
        CASE WHEN meter IS NULL OR NOT regexp_matches(meter, '[a-zA-Z]') THEN 'meter' END,
        CASE WHEN pre_tax_cost IS NULL THEN 'cost' END,
        CASE WHEN usage_quantity IS NULL OR usage_quantity = 0 THEN 'quantity' END
    ) AS faults
FROM dated_lines
WHERE faults <> ''
