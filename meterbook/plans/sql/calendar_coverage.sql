-- uses: consumed_rows, billing_daily
SELECT calendar_date, year(calendar_date)::INT AS calendar_year,
    month(calendar_date)::INT AS calendar_month, sum(sum_cu) AS sum_cu,
    sum(static_storage_in_gb) AS static_storage_in_gb, sum(pre_tax_cost) AS pre_tax_cost
FROM (
    SELECT DATE '2025-01-01' + n::INT AS calendar_date FROM range(365) AS offsets(n)
    UNION ALL BY NAME
    SELECT calendar_date, sum_cu, static_storage_in_gb FROM consumed_rows
    UNION ALL BY NAME
    SELECT CASE WHEN year(usage_date) = 2025 THEN usage_date END AS calendar_date, pre_tax_cost
    FROM billing_daily
)
GROUP BY ALL
