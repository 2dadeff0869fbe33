WITH counted AS (
    SELECT name_kind, spelling,
        lower(regexp_replace(spelling, '[^a-zA-Z]', '', 'g')) AS cleaned_key, count(*) AS row_count
    FROM (
        SELECT 'operation' AS name_kind, operation_name AS spelling FROM usage_records
        UNION ALL SELECT 'operation', operation_name FROM storage_records
        UNION ALL SELECT 'operation', operation_name FROM meter_list
        UNION ALL SELECT 'operation', operation_name FROM meter_overrides
        UNION ALL SELECT 'meter', meter FROM cost_lines
        UNION ALL SELECT 'meter', billing_meter FROM meter_list
        UNION ALL SELECT 'meter', billing_meter FROM meter_overrides
    )
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT name_kind, spelling, cleaned_key,
    count(*) OVER (PARTITION BY name_kind, cleaned_key) AS spellings, row_count
FROM counted
QUALIFY spellings > 1 OR cleaned_key = ''
