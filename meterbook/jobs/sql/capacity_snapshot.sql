-- uses: export_records
WITH texts AS (
    SELECT cells[list_position(cell_names, 'capacityId')] AS capacity_id,
        cells[list_position(cell_names, 'CapacityName')] AS capacity_name,
        cells[list_position(cell_names, 'region')] AS region_name,
        cells[list_position(cell_names, 'sku')] AS sku,
        cells[list_position(cell_names, 'capacityPlan')] AS capacity_plan,
        cells[list_position(cell_names, 'state')] AS capacity_state,
        cells[list_position(cell_names, 'source')] AS capacity_source,
        cells[list_position(cell_names, 'mode')] AS capacity_mode,
        cells[list_position(cell_names, 'capacityNumberOfVCores')] AS number_of_vcores,
        cells[list_position(cell_names, 'capacityMemoryInGB')] AS memory_in_gb,
        cells[list_position(cell_names, 'addonId')] AS addon_id,
        cells[list_position(cell_names, 'creationDate')] AS creation_date,
        cells[list_position(cell_names, 'Owners')] AS owners
    FROM export_records
    WHERE entity = 'Capacities' AND newest
)
SELECT * REPLACE (
    try_cast(regexp_extract(capacity_state, '^[+-]?[0-9]+$') AS BIGINT) AS capacity_state,
    try_cast(regexp_extract(capacity_source, '^[+-]?[0-9]+$') AS BIGINT) AS capacity_source,
    try_cast(regexp_extract(capacity_mode, '^[+-]?[0-9]+$') AS BIGINT) AS capacity_mode,
    try_cast(regexp_extract(number_of_vcores, '^[+-]?[0-9]+$') AS BIGINT) AS number_of_vcores,
    try_cast(regexp_extract(memory_in_gb, '^[+-]?[0-9]+$') AS BIGINT) AS memory_in_gb,
    CASE WHEN length(creation_date) = 19
        THEN try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S') END AS creation_date
)
FROM texts
