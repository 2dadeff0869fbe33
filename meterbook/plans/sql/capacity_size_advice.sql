-- uses: sized_capacities
WITH daily AS (
    SELECT capacity_id, usage_ts::DATE AS usage_date, sum(sum_cu) AS used
    FROM usage_records
    WHERE usage_date BETWEEN DATE '2025-03-02' AND DATE '2025-04-30'
    GROUP BY ALL HAVING sum(sum_cu::DECIMAL(38, 12)) > 0
), needs AS (
    SELECT capacity_id, units, list_sort(list(used))[(9 * count(*) + 9) // 10] / 86400 AS need
    FROM sized_capacities LEFT JOIN daily USING (capacity_id)
    GROUP BY ALL
), advised AS (
    SELECT *, (SELECT min(1::BIGINT << n) FROM range(1, 62) r(n) WHERE pow(2, n) >= need) AS size
    FROM needs
)
SELECT capacity_id, units, coalesce(need, 0) AS needed_units, coalesce(size, 0) AS advised_units,
    CASE WHEN size IS NULL THEN 'pause' WHEN size < units THEN 'shrink'
        WHEN need > units THEN 'grow' ELSE 'keep' END AS advice
FROM advised
