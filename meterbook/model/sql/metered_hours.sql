-- Unit hours that lack nothing to be priced but perhaps a rate.
-- uses: expanded_rows
SELECT usage_date, capacity_name, meter_key, sum(sum_cu) / 3600 AS cu_hours
FROM expanded_rows
WHERE sum_cu IS NOT NULL AND calendar_date IS NOT NULL
    AND capacity_name IS NOT NULL AND meter_key IS NOT NULL
GROUP BY ALL
