-- uses: consumed_rows, dated_lines
SELECT fact_name, usage_date, count(*) AS row_count, coalesce(sum(amount), 0) AS amount,
    count(*) FILTER (delay > allowed) AS late_rows,
    coalesce(sum(amount) FILTER (delay > allowed), 0) AS late_amount, max(delay)::INT AS max_delay
FROM (
    SELECT fact_name, usage_date, amount, landed_at::DATE - usage_date AS delay, 1 AS allowed
    FROM consumed_rows
    UNION ALL
    SELECT 'billing', line_date, pre_tax_cost, landed_at::DATE - line_date, 0 FROM dated_lines
)
WHERE usage_date IS NOT NULL
GROUP BY ALL
