-- uses: billing_ingest, usage_ingest, storage_ingest, consumed_rows, dated_lines
WITH stored AS (
    SELECT fact_name, usage_date, sum(amount::DECIMAL(38, 12)) AS kept
    FROM (
        SELECT 'billing' AS fact_name, usage_date, pre_tax_cost AS amount FROM billing_ingest
        UNION ALL SELECT 'usage', usage_date, sum_cu FROM usage_ingest
        UNION ALL SELECT 'storage', usage_date, static_storage_in_gb FROM storage_ingest
    )
    GROUP BY ALL
), landed AS (
    SELECT fact_name, usage_date, sum(amount::DECIMAL(38, 12)) AS came
    FROM (
        SELECT fact_name, usage_date, amount FROM consumed_rows
        WHERE coalesce(amount, sum_duration, utilization_in_gb) IS NOT NULL
        UNION ALL SELECT 'billing', line_date, pre_tax_cost FROM dated_lines
        WHERE subscription_id IN (SELECT subscription_id FROM billing_scopes)
    )
    GROUP BY ALL
), spans AS (
    SELECT fact_name, min(usage_date) AS first_date, max(usage_date) AS last_date
    FROM stored GROUP BY ALL
)
SELECT fact_name, usage_date, coalesce(kept, 0)::DOUBLE AS stored_amount,
    coalesce(came, 0)::DOUBLE AS landed_amount,
    round(coalesce(came, 0) - coalesce(kept, 0), 7)::DOUBLE AS missing_amount
FROM stored FULL JOIN landed USING (fact_name, usage_date) JOIN spans USING (fact_name)
WHERE usage_date BETWEEN first_date AND last_date
