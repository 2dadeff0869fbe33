-- uses: merged_mapping
SELECT DISTINCT billing_meter, meter_key FROM merged_mapping
