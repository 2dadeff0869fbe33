-- uses: capacity_billing, operation_meter_lookup
SELECT usage_date, capacity_name, meter_key, max(rate) AS max_rate,
    round(max(rate)::DECIMAL(38, 10), 4)::DOUBLE AS rounded_rate
FROM capacity_billing
WHERE rate IS NOT NULL AND meter_key IN (SELECT meter_key FROM operation_meter_lookup)
GROUP BY ALL
