-- uses: workspace_records
SELECT workspace_id, workspace_key, workspace_name, capacity_id, provision_state, cost_center,
    concat_ws('-', capacity_id, workspace_id) AS capacity_workspace_key
FROM workspace_records
WHERE newest
