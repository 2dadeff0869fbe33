-- uses: consumed_rows
WITH RECURSIVE seats AS (
    SELECT * FROM (
        SELECT workspace_id, capacity_id FROM consumed_rows
        UNION SELECT workspace_id, capacity_id FROM workspaces
    ) WHERE workspace_id IS NOT NULL AND capacity_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.capacity_id AS one_end, b.capacity_id AS other_end
    FROM seats a JOIN seats b USING (workspace_id)
), reach AS (
    SELECT one_end AS capacity_id, other_end AS reached FROM links
    UNION
    SELECT capacity_id, other_end FROM reach JOIN links ON one_end = reached
), members AS (
    SELECT capacity_id, min(reached) AS group_id FROM reach GROUP BY 1
)
SELECT capacity_id, group_id, capacity_count, workspace_count
FROM members
JOIN (
    SELECT group_id, count(DISTINCT capacity_id) AS capacity_count,
        count(DISTINCT workspace_id) AS workspace_count
    FROM members JOIN seats USING (capacity_id) GROUP BY 1
) USING (group_id)
