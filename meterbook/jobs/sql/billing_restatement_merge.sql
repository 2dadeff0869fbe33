-- uses: typed_response_rows
SELECT usage_date, resource_id, meter, resource_guid, meter_sub_category, pre_tax_cost,
    usage_quantity, rate, response_id, fetched_at
FROM typed_response_rows
WHERE usage_date IS NOT NULL AND resource_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY usage_date, resource_id, meter, resource_guid
    ORDER BY fetched_at DESC, response_id DESC, row_index DESC
)
