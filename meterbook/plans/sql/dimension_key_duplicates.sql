SELECT key_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS variant_count
FROM (
    SELECT 'capacity_name' AS key_name, capacity_name AS key_value, to_json(c)::VARCHAR AS whole_row
    FROM capacities c
    UNION ALL
    SELECT 'capacity_workspace_key', concat_ws('-', capacity_id, workspace_id), to_json(w)::VARCHAR
    FROM workspaces w
    UNION ALL
    SELECT 'operation_key', lower(regexp_replace(operation_name, '[^a-zA-Z]', '', 'g')),
        to_json(m)::VARCHAR
    FROM meter_list m
    UNION ALL
    SELECT 'meter_key', lower(regexp_replace(billing_meter, '[^a-zA-Z]', '', 'g')), billing_meter
    FROM (SELECT billing_meter FROM meter_list UNION SELECT billing_meter FROM meter_overrides)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
