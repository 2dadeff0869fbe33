-- uses: priced_usage
SELECT capacity_name, month_start,
    row_number() OVER (
        PARTITION BY capacity_name, month_start
        ORDER BY round(cost, 6) DESC, workspace_id, item_kind NULLS FIRST, item_name NULLS FIRST
    )::INT AS cost_rank,
    workspace_id, item_kind, item_name, cost,
    cost / nullif(sum(cost) OVER (PARTITION BY capacity_name, month_start), 0) AS share
FROM (
    SELECT capacity_name, month_start, workspace_id, item_kind, item_name, sum(row_cost) AS cost
    FROM priced_usage GROUP BY ALL
)
QUALIFY cost_rank <= 10
