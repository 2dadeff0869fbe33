-- uses: priced_rows, capacity_billing
WITH billed AS (
    SELECT capacity_name, month_start, meter_key,
        coalesce(sum(pre_tax_cost::DECIMAL(38, 9))::DOUBLE, 0) AS billed_cost
    FROM capacity_billing GROUP BY ALL
), allocated AS (
    SELECT capacity_name, month_start, meter_key, sum(row_cost) AS total
    FROM priced_rows GROUP BY ALL
)
SELECT billed.*, coalesce(total, 0) AS allocated_cost,
    coalesce(total, 0) / nullif(billed_cost, 0) AS recovery
FROM billed
LEFT JOIN allocated USING (capacity_name, month_start, meter_key)
