-- uses: billing_ingest, dated_lines
WITH in_scope AS (
    SELECT * FROM dated_lines SEMI JOIN billing_scopes USING (subscription_id)
), corrected_days AS (
    SELECT line_date
    FROM in_scope
    WHERE landed_at >= DATE '2025-05-01'
        AND line_date >= (SELECT min(usage_date) FROM billing_ingest)
        AND line_date <= (SELECT max(usage_date) FROM billing_ingest)
), reloaded AS (
    SELECT line_date AS usage_date, resource_id, meter, resource_guid, meter_sub_category, currency,
        sum(pre_tax_cost::DECIMAL(38, 12))::DOUBLE AS pre_tax_cost,
        sum(usage_quantity::DECIMAL(38, 12))::DOUBLE AS usage_quantity
    FROM in_scope SEMI JOIN corrected_days USING (line_date)
    GROUP BY ALL
)
SELECT * FROM billing_ingest ANTI JOIN corrected_days ON line_date = usage_date
UNION ALL
SELECT *, string_split(resource_id, '/')[9], lower(regexp_replace(meter, '[^a-zA-Z]', '', 'g')),
    pre_tax_cost / nullif(usage_quantity, 0)
FROM reloaded
