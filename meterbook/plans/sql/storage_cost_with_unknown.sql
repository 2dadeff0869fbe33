-- uses: expanded_rows, billing_expanded
WITH rates AS (
    SELECT calendar_date, capacity_name, meter_key, max(rate) AS rate
    FROM billing_expanded WHERE rate IS NOT NULL GROUP BY ALL
), held AS (
    SELECT calendar_date, capacity_name, workspace_id, meter_key,
        sum(static_storage_in_gb) / 30 AS gb_months
    FROM expanded_rows WHERE static_storage_in_gb IS NOT NULL GROUP BY ALL
)
SELECT h.*, rate, gb_months * rate AS cost
FROM held h
JOIN rates r ON r.calendar_date IS NOT DISTINCT FROM h.calendar_date
    AND r.capacity_name IS NOT DISTINCT FROM h.capacity_name
    AND r.meter_key IS NOT DISTINCT FROM h.meter_key
