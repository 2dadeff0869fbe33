SELECT region_name, capacity_plan, count(*) AS capacity_count,
    sum(number_of_vcores)::BIGINT AS number_of_vcores, sum(memory_in_gb)::BIGINT AS memory_in_gb,
    (
        SELECT count(DISTINCT workspace_id)
        FROM workspaces JOIN capacities host USING (capacity_id)
        WHERE host.region_name IS NOT DISTINCT FROM c.region_name
            AND host.capacity_plan IS NOT DISTINCT FROM c.capacity_plan
    ) AS workspace_count
FROM capacities c
GROUP BY region_name, capacity_plan
