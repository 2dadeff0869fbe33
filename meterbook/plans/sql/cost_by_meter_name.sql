-- uses: priced_rows
WITH candidates AS (
    SELECT *, lower(regexp_replace(operation_name, '[^a-zA-Z]', '', 'g')) AS operation_key,
        lower(regexp_replace(billing_meter, '[^a-zA-Z]', '', 'g')) AS meter_key
    FROM (
        SELECT operation_name, billing_meter, true AS by_hand FROM meter_overrides
        UNION ALL
        SELECT operation_name, replace(billing_meter, 'Operations via API', 'Operations via Proxy'),
            false
        FROM meter_list
    )
    WHERE operation_name IS NOT NULL AND billing_meter IS NOT NULL
    QUALIFY by_hand = max(by_hand) OVER (PARTITION BY operation_key)
), costs AS (
    SELECT meter_key, operation_key, month_start, coalesce(sum(compute_part), 0) AS compute_cost,
        coalesce(sum(storage_part), 0) AS storage_cost, sum(row_cost) AS total_cost
    FROM priced_rows GROUP BY ALL
)
SELECT (SELECT min(billing_meter) FROM candidates WHERE meter_key = c.meter_key) AS billing_meter,
    (SELECT min(operation_name) FROM candidates WHERE operation_key = c.operation_key)
        AS operation_name,
    month_start, compute_cost, storage_cost, total_cost
FROM costs c
