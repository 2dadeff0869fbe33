-- uses: consumed_rows
SELECT usage_date, workspace_id, workspace_name, capacity_id, item_kind, item_name, operation_name,
    sum(sum_cu) AS sum_cu, sum(sum_duration) AS sum_duration, capacity_workspace_key, operation_key
FROM consumed_rows r
GROUP BY ALL
HAVING count(r.sum_cu) + count(r.sum_duration) > 0
