-- uses: export_records
SELECT row_id, taken_at, newest,
    cells[list_position(cell_names, 'WorkspaceId')] AS workspace_id,
    cells[list_position(cell_names, 'WorkspaceKey')] AS workspace_key,
    cells[list_position(cell_names, 'WorkspaceName')] AS workspace_name,
    cells[list_position(cell_names, 'PremiumCapacityId')] AS capacity_id,
    cells[list_position(cell_names, 'WorkspaceProvisionState')] AS provision_state,
    cells[list_position(cell_names, 'CostCenter')] AS cost_center
FROM export_records
WHERE entity = 'Workspaces'
