-- uses: workspace_records
WITH exports AS (
    SELECT taken_at, row_number() OVER (ORDER BY taken_at) AS nth,
        lead(taken_at) OVER (ORDER BY taken_at) AS next_taken_at
    FROM (SELECT DISTINCT taken_at FROM snapshot_rows WHERE entity = 'Workspaces')
), sightings AS (
    SELECT * FROM workspace_records JOIN exports USING (taken_at)
    WHERE workspace_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY taken_at, workspace_id, capacity_id)
), islands AS (
    SELECT *, nth - row_number() OVER (
        PARTITION BY workspace_id, capacity_id, workspace_name, provision_state ORDER BY nth
    ) AS island
    FROM sightings
)
SELECT workspace_id, capacity_id, min(taken_at) AS valid_from,
    first(next_taken_at ORDER BY nth DESC) AS valid_to, workspace_name, provision_state
FROM islands
GROUP BY workspace_id, capacity_id, workspace_name, provision_state, island
