-- uses: page_pairs
WITH entries AS (
    SELECT page_id AS found_in, operation_key, min(meter_key) AS meter_key
    FROM page_pairs WHERE operation_name IS NOT NULL AND meter_key <> '' GROUP BY ALL
), fetches AS (
    SELECT page_id, url,
        lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS earlier
    FROM doc_pages WHERE html IS NOT NULL
    QUALIFY earlier IS NOT NULL
)
SELECT page_id, operation_key, url,
    CASE WHEN o.meter_key IS NULL THEN 'added' WHEN n.meter_key IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    o.meter_key AS old_meter_key, n.meter_key AS new_meter_key
FROM (SELECT * FROM fetches JOIN entries ON found_in = earlier) o
FULL JOIN (SELECT * FROM fetches JOIN entries ON found_in = page_id) n
    USING (page_id, url, operation_key)
WHERE o.meter_key IS DISTINCT FROM n.meter_key
