-- Response rows as billing rows.
-- uses: response_rows
WITH typed AS (
    SELECT response_id, row_index,
        try_strptime(
            regexp_extract(cells[list_position(column_names, 'UsageDate')], '^[0-9]{8}$'), '%Y%m%d'
        )::DATE AS usage_date,
        cells[list_position(column_names, 'ResourceId')] AS resource_id,
        cells[list_position(column_names, 'Meter')] AS meter,
        cells[list_position(column_names, 'ResourceGuid')] AS resource_guid,
        cells[list_position(column_names, 'MeterSubCategory')] AS meter_sub_category,
        cells[list_position(column_names, 'Currency')] AS currency,
        cells[list_position(column_names, 'UnitOfMeasure')] AS unit_of_measure,
        try_cast(cells[list_position(column_names, 'PreTaxCost')] AS DOUBLE) AS pre_tax_cost,
        try_cast(cells[list_position(column_names, 'UsageQuantity')] AS DOUBLE) AS usage_quantity,
        fetched_at
    FROM response_rows
)
SELECT *,
    string_split(resource_id, '/')[9] AS resource_name,
    lower(regexp_replace(meter, '[^a-zA-Z]', '', 'g')) AS meter_key,
    pre_tax_cost / nullif(usage_quantity, 0) AS rate
FROM typed
