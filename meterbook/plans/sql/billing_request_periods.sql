-- uses: dated_lines
SELECT subscription_id, coalesce(last_held, DATE '2025-01-20' - 20) AS mark,
    last_held IS NULL AS defaulted, strftime(mark + 1, '%Y-%m-%dT%H:%M:%S') AS period_from,
    '2025-01-20T00:00:00' AS period_to, mark + 1 <= DATE '2025-01-20' AS has_work
FROM (SELECT DISTINCT subscription_id FROM billing_scopes)
LEFT JOIN (
    SELECT subscription_id, max(line_date) AS last_held
    FROM dated_lines WHERE landed_at::DATE <= DATE '2025-01-20' GROUP BY 1
) USING (subscription_id)
