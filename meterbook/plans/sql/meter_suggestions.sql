-- uses: consumed_rows, operation_meter_lookup
SELECT u.*, best.*
FROM (
    SELECT operation_key, count(*) AS row_count
    FROM consumed_rows ANTI JOIN operation_meter_lookup USING (operation_key)
    WHERE operation_key IS NOT NULL
    GROUP BY 1
) u
LEFT JOIN LATERAL (
    SELECT m.operation_key AS nearest_key,
        levenshtein(m.operation_key, u.operation_key)::INT AS distance, m.meter_key
    FROM operation_meter_lookup m ORDER BY distance, nearest_key LIMIT 1
) best ON true
