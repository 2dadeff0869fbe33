-- uses: loaded_consumption
WITH runs AS (
    SELECT unnest(['2025-01-20', '2025-03-01', '2025-03-10', '2025-04-30'])::DATE AS run_date
), dimension_runs AS (
    SELECT *, (
        SELECT max(taken_at) FROM snapshot_rows WHERE entity = listed AND taken_at::DATE <= run_date
    ) AS newest
    FROM (SELECT run_date, unnest(['Capacities', 'Workspaces']) AS listed FROM runs)
)
SELECT run_date, lower(listed) AS table_name, count(row_id) AS row_count,
    NULL::DATE AS last_date, NULL::DOUBLE AS amount
FROM dimension_runs
LEFT JOIN snapshot_rows ON entity = listed AND taken_at = newest AND len(headers) = len(cells)
GROUP BY run_date, listed
UNION ALL
SELECT run_date, table_name, count(usage_date), max(usage_date),
    sum(coalesce(sum_cu, static_storage_in_gb))
FROM (SELECT run_date, unnest(['usage', 'storage']) AS table_name FROM runs)
LEFT JOIN loaded_consumption
    ON schedule = 'refresh' AND fact_name = table_name AND run_day <= run_date
GROUP BY run_date, table_name
