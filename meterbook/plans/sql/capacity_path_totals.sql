-- uses: consumed_rows
WITH routed AS (
    SELECT sum_cu, static_storage_in_gb, c.capacity_id AS recorded_id, w.capacity_id AS listed_id
    FROM consumed_rows r
    LEFT JOIN capacities c ON c.capacity_id = r.capacity_id
    LEFT JOIN (SELECT DISTINCT * FROM workspaces) w
        ON w.workspace_id = r.workspace_id AND w.capacity_id = c.capacity_id
)
SELECT capacity_id, capacity_name,
    coalesce(r.cu, 0) AS recorded_cu, coalesce(l.cu, 0) AS listed_cu,
    coalesce(r.gb, 0) AS recorded_gb, coalesce(l.gb, 0) AS listed_gb
FROM (SELECT capacity_id, capacity_name FROM capacities UNION ALL SELECT NULL, NULL)
LEFT JOIN (
    SELECT recorded_id, sum(sum_cu) AS cu, sum(static_storage_in_gb) AS gb FROM routed GROUP BY 1
) r ON recorded_id IS NOT DISTINCT FROM capacity_id
LEFT JOIN (
    SELECT listed_id, sum(sum_cu) AS cu, sum(static_storage_in_gb) AS gb FROM routed GROUP BY 1
) l ON listed_id IS NOT DISTINCT FROM capacity_id
