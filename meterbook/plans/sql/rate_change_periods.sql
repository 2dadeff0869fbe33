-- uses: rate_by_grain
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY capacity_name, meter_key ORDER BY usage_date)
        - row_number() OVER (
            PARTITION BY capacity_name, meter_key, rounded_rate ORDER BY usage_date
        ) AS island
    FROM rate_by_grain
), spans AS (
    SELECT capacity_name, meter_key, min(usage_date) AS first_date, max(usage_date) AS last_date,
        count(*)::INT AS billed_days, rounded_rate AS rate
    FROM islands GROUP BY capacity_name, meter_key, rounded_rate, island
)
SELECT *,
    lag(rate) OVER (PARTITION BY capacity_name, meter_key ORDER BY first_date) AS previous_rate
FROM spans
