SELECT capacity_id, try_cast(sku[2:] AS BIGINT) AS units
FROM capacities
WHERE regexp_full_match(sku, 'U[0-9]{1,9}') AND try_cast(sku[2:] AS BIGINT) > 0
