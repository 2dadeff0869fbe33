-- uses: published_meters
WITH overrides AS (
    SELECT lower(regexp_replace(operation_name, '[^a-zA-Z]', '', 'g')) AS operation_key,
        min(lower(regexp_replace(billing_meter, '[^a-zA-Z]', '', 'g'))) AS meter_key
    FROM meter_overrides
    GROUP BY 1
)
SELECT *, true AS overridden FROM overrides
UNION ALL
SELECT *, false FROM published_meters ANTI JOIN overrides USING (operation_key)
