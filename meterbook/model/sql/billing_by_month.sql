-- Every billing row with its month, which is null outside the calendar.
-- uses: billing_daily
SELECT *,
    CASE WHEN year(usage_date) = 2025 THEN date_trunc('month', usage_date)::DATE END AS month_start
FROM billing_daily
