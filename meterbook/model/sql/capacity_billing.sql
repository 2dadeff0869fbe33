-- The calendar's billing rows of listed capacity names.
-- uses: billing_daily
SELECT *, resource_name AS capacity_name, date_trunc('month', usage_date)::DATE AS month_start
FROM billing_daily
WHERE year(usage_date) = 2025 AND resource_name IN (SELECT capacity_name FROM capacities)
