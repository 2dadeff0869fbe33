SELECT workspace_id, count(*)::INT AS observed_days, regr_slope(held, nth_day) AS gb_per_day,
    regr_intercept(held, nth_day)
        + regr_slope(held, nth_day) * (DATE '2025-05-31' - DATE '2025-01-01') AS projected_gb
FROM (
    SELECT workspace_id, usage_ts::DATE - DATE '2025-01-01' AS nth_day,
        sum(static_storage_in_gb) AS held
    FROM storage_records
    WHERE workspace_id IS NOT NULL AND usage_ts IS NOT NULL AND static_storage_in_gb IS NOT NULL
    GROUP BY ALL
)
GROUP BY workspace_id
HAVING count(*) >= 14
