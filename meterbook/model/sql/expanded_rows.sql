-- Every usage and storage record with whatever its dimensions know of it.
-- uses: consumed_rows, operation_meter_lookup
SELECT r.*, w.workspace_id IS NOT NULL AS listed, w.workspace_name AS listed_name,
    w.provision_state, c.capacity_name, c.region_name, c.sku, m.meter_key
FROM consumed_rows r
LEFT JOIN (SELECT DISTINCT * FROM workspaces) w
    ON w.workspace_id = r.workspace_id AND w.capacity_id IS NOT DISTINCT FROM r.capacity_id
LEFT JOIN capacities c ON c.capacity_id = w.capacity_id
LEFT JOIN operation_meter_lookup m ON m.operation_key = r.operation_key
