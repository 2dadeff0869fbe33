-- uses: loaded_consumption, usage_backfill, billing_ingest, billing_late_reload, page_pairs
-- uses: export_records, load_windows
WITH steps(step_no, day) AS (
    VALUES (1, DATE '2025-01-20'), (2, DATE '2025-03-01'), (3, DATE '2025-04-30'),
        (4, DATE '2025-04-30'), (5, DATE '2025-04-30')
), consumed AS (
    SELECT step_no, fact_name, usage_date, workspace_id, capacity_id, operation_key,
        coalesce(sum_cu, static_storage_in_gb) AS amount
    FROM steps JOIN loaded_consumption ON schedule = 'ingest' AND run_day <= day
    WHERE step_no < 4 OR fact_name = 'storage'
    UNION ALL
    SELECT step_no, 'usage', usage_date, workspace_id, capacity_id, operation_key, sum_cu
    FROM steps, usage_backfill WHERE step_no >= 4
), billed AS (
    SELECT step_no, b.* FROM steps, billing_ingest b
    WHERE step_no < 5 AND day >= (
        SELECT max(run_day) FROM load_windows WHERE fact_name = 'billing' AND mark < usage_date
    )
    UNION ALL SELECT 5, * FROM billing_late_reload
), listed AS (
    SELECT step_no, lower(entity) AS table_name,
        cells[list_position(cell_names, 'WorkspaceId')] AS workspace_id,
        cells[list_position(
            cell_names, if(entity = 'Capacities', 'capacityId', 'PremiumCapacityId')
        )] AS capacity_id,
        cells[list_position(cell_names, 'CapacityName')] AS capacity_name
    FROM steps, export_records r
    WHERE entity IN ('Capacities', 'Workspaces') AND taken_at = (
        SELECT max(taken_at) FROM snapshot_rows WHERE entity = r.entity AND taken_at::DATE <= day
    )
), pairs AS (
    SELECT DISTINCT * EXCLUDE (page_id) FROM page_pairs JOIN (
        SELECT step_no, first(page_id ORDER BY fetched_at DESC, page_id DESC) AS page_id
        FROM steps JOIN doc_pages ON fetched_at::DATE <= day AND html IS NOT NULL
        GROUP BY step_no, url
    ) USING (page_id)
), overrides AS (
    SELECT DISTINCT step_no, operation_name, billing_meter,
        lower(regexp_replace(operation_name, '[^a-zA-Z]', '', 'g')) AS operation_key,
        lower(regexp_replace(billing_meter, '[^a-zA-Z]', '', 'g')) AS meter_key
    FROM steps, meter_overrides
), mapped AS (
    SELECT * FROM pairs ANTI JOIN overrides USING (step_no, operation_key)
    UNION ALL BY NAME
    SELECT overrides.* FROM overrides LEFT JOIN pairs USING (step_no, operation_key)
), costs AS (
    SELECT step_no, fact_name AS table_name, sum(if(fact_name = 'usage',
        amount / 3600 * round(max_rate::DECIMAL(38, 10), 4)::DOUBLE, amount / 30 * max_rate
    )) AS allocated_cost
    FROM consumed
    SEMI JOIN (FROM listed WHERE table_name = 'workspaces')
        USING (step_no, workspace_id, capacity_id)
    JOIN (
        SELECT step_no, capacity_id, min(capacity_name) AS resource_name
        FROM listed WHERE table_name = 'capacities' GROUP BY ALL
    ) USING (step_no, capacity_id)
    JOIN (
        SELECT step_no, operation_key, min(meter_key) AS meter_key
        FROM mapped WHERE meter_key <> '' GROUP BY ALL
    ) USING (step_no, operation_key)
    JOIN (
        SELECT step_no, usage_date, resource_name, meter_key, max(rate) AS max_rate
        FROM billed GROUP BY ALL
    ) USING (step_no, usage_date, resource_name, meter_key)
    GROUP BY ALL
), all_rows AS (
    SELECT step_no, fact_name AS table_name, usage_date, amount FROM consumed
    UNION ALL SELECT step_no, 'billing', usage_date, pre_tax_cost FROM billed
    UNION ALL SELECT step_no, table_name, NULL, NULL FROM listed
    UNION ALL SELECT step_no, 'mapping', NULL, NULL FROM mapped
    UNION ALL SELECT step_no, 'meters', NULL, NULL FROM mapped GROUP BY step_no, billing_meter
    UNION ALL SELECT step_no, 'calendar', NULL, NULL FROM steps, range(365)
)
SELECT step_no, table_name, count(all_rows.step_no) AS row_count, max(usage_date) AS last_date,
    sum(amount) AS amount, any_value(allocated_cost) AS allocated_cost
FROM (
    SELECT step_no, unnest(['billing', 'usage', 'storage', 'capacities', 'workspaces', 'calendar',
        'mapping', 'meters']) AS table_name
    FROM steps
)
LEFT JOIN all_rows USING (step_no, table_name) LEFT JOIN costs USING (step_no, table_name)
GROUP BY ALL
