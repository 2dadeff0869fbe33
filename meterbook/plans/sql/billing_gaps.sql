-- uses: consumed_rows, capacity_billing
WITH gaps AS (
    SELECT capacity_name, usage_date, sum(sum_cu) AS used
    FROM consumed_rows
    JOIN capacities USING (capacity_id)
    ANTI JOIN capacity_billing USING (capacity_name, usage_date)
    WHERE sum_cu > 0 AND calendar_date IS NOT NULL AND capacity_name IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *,
        usage_date - row_number() OVER (PARTITION BY capacity_name ORDER BY usage_date)::INT
            AS island
    FROM gaps
)
SELECT capacity_name, min(usage_date) AS first_date, max(usage_date) AS last_date,
    count(*)::INT AS gap_days, sum(used) / 3600 AS cu_hours
FROM islands
GROUP BY capacity_name, island
