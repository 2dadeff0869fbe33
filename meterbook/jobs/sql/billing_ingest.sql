-- uses: dated_lines, load_windows
SELECT *, string_split(resource_id, '/')[9] AS resource_name,
    lower(regexp_replace(meter, '[^a-zA-Z]', '', 'g')) AS meter_key,
    pre_tax_cost / nullif(usage_quantity, 0) AS rate
FROM (
    SELECT line_date AS usage_date, resource_id, meter, resource_guid, meter_sub_category, currency,
        sum(pre_tax_cost::DECIMAL(38, 12))::DOUBLE AS pre_tax_cost,
        sum(usage_quantity::DECIMAL(38, 12))::DOUBLE AS usage_quantity
    FROM dated_lines
    SEMI JOIN billing_scopes USING (subscription_id)
    JOIN load_windows
        ON line_date > mark AND line_date <= through_day AND landed_at::DATE <= run_day
    WHERE schedule = 'ingest' AND fact_name = 'billing'
    GROUP BY ALL
)
