-- The days that each scheduled run of a load reads: after `mark`, through `through_day`.
-- uses: consumed_rows, dated_lines
WITH RECURSIVE schedules(schedule, fact_name, lookback, behind, run_days) AS (
    VALUES
        ('ingest', 'billing', 20, 0, ['2025-01-20', '2025-03-01', '2025-04-30', '2025-04-30']),
        ('ingest', 'usage', 30, 1, ['2025-01-20', '2025-03-01', '2025-04-30', '2025-04-30']),
        ('ingest', 'storage', 30, 1, ['2025-01-20', '2025-03-01', '2025-04-30', '2025-04-30']),
        ('refresh', 'usage', 30, 1, ['2025-01-20', '2025-03-01', '2025-03-10', '2025-04-30']),
        ('refresh', 'storage', 30, 1, ['2025-01-20', '2025-03-10', '2025-04-30'])
), runs AS (
    SELECT * EXCLUDE (run_days), unnest(run_days)::DATE AS run_day,
        generate_subscripts(run_days, 1) AS nth
    FROM schedules
), loadable AS (
    SELECT fact_name, usage_date, landed_at::DATE AS landed_on FROM consumed_rows
    WHERE coalesce(sum_cu, sum_duration, utilization_in_gb, static_storage_in_gb) IS NOT NULL
    UNION
    SELECT 'billing', line_date, landed_at::DATE
    FROM dated_lines SEMI JOIN billing_scopes USING (subscription_id)
), progress(schedule, fact_name, nth, run_day, mark, through_day, last_loaded) AS (
    SELECT schedule, fact_name, 0::BIGINT, NULL::DATE, NULL::DATE, NULL::DATE, NULL::DATE
    FROM schedules
    UNION ALL
    SELECT r.schedule, r.fact_name, r.nth, r.run_day,
        coalesce(p.last_loaded, r.run_day - lookback), r.run_day - behind,
        coalesce((
            SELECT max(usage_date) FROM loadable l
            WHERE l.fact_name = r.fact_name AND landed_on <= r.run_day
                AND usage_date > coalesce(p.last_loaded, r.run_day - lookback)
                AND usage_date <= r.run_day - behind
        ), p.last_loaded)
    FROM progress p
    JOIN runs r ON r.schedule = p.schedule AND r.fact_name = p.fact_name AND r.nth = p.nth + 1
)
SELECT schedule, fact_name, run_day, mark, through_day FROM progress WHERE nth > 0
