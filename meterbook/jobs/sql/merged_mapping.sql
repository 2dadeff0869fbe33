-- The pairs of each page's newest fetch, with the overrides merged in.
-- uses: page_pairs
WITH pairs AS (
    SELECT DISTINCT * EXCLUDE (page_id) FROM page_pairs
    WHERE page_id IN (
        SELECT first(page_id ORDER BY fetched_at DESC, page_id DESC)
        FROM doc_pages WHERE html IS NOT NULL GROUP BY url
    )
), overrides AS (
    SELECT DISTINCT operation_name, billing_meter,
        lower(regexp_replace(operation_name, '[^a-zA-Z]', '', 'g')) AS operation_key,
        lower(regexp_replace(billing_meter, '[^a-zA-Z]', '', 'g')) AS meter_key
    FROM meter_overrides
)
SELECT * FROM pairs ANTI JOIN overrides USING (operation_key)
UNION ALL
SELECT overrides.* FROM overrides LEFT JOIN pairs USING (operation_key)
