-- uses: capacity_billing
WITH spans AS (
    SELECT capacity_name, min(usage_date) AS first_day, max(usage_date) AS final_day
    FROM capacity_billing GROUP BY 1
), every_day AS (
    SELECT capacity_name,
        unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS usage_date
    FROM spans
), daily AS (
    SELECT capacity_name, usage_date, coalesce(sum(pre_tax_cost), 0) AS day_cost
    FROM every_day LEFT JOIN capacity_billing USING (capacity_name, usage_date)
    GROUP BY ALL
)
SELECT *,
    sum(day_cost) OVER (PARTITION BY capacity_name, month(usage_date) ORDER BY usage_date)
        AS month_to_date,
    sum(day_cost) OVER (
        PARTITION BY capacity_name ORDER BY usage_date
        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    ) AS trailing_week
FROM daily
