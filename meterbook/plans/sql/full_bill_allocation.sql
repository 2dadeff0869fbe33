-- uses: priced_rows, capacity_billing
WITH bills AS (
    SELECT capacity_name, month_start, coalesce(sum(pre_tax_cost), 0) AS bill
    FROM capacity_billing GROUP BY ALL
), direct AS (
    SELECT capacity_name, month_start, workspace_id, sum(row_cost) AS own
    FROM priced_rows GROUP BY ALL HAVING sum(row_cost) > 0
)
SELECT capacity_name, month_start, workspace_id, coalesce(own, 0) AS direct_cost,
    coalesce(bill * own / sum(own) OVER (PARTITION BY capacity_name, month_start), bill)
        AS charged_cost
FROM bills
LEFT JOIN direct USING (capacity_name, month_start)
