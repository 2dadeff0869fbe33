-- The ledger's capacity lines, with their date where the number is a real one.
SELECT *,
    CASE WHEN length(usage_date::VARCHAR) = 8 AND usage_date > 0
        THEN try_strptime(usage_date::VARCHAR, '%Y%m%d')::DATE END AS line_date
FROM cost_lines
WHERE resource_type = 'p.compute/capacities'
