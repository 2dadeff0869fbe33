SELECT entity, header, replace(string_split(header, '[')[-1], ']', '') AS fact_name,
    replace(fact_name, ' ', '') AS dimension_name,
    min(taken_at) AS first_seen, max(taken_at) AS last_seen, count(DISTINCT row_id) AS row_count,
    max(taken_at) = max(newest) AS in_latest
FROM (
    SELECT row_id, entity, taken_at, unnest(headers) AS header,
        max(taken_at) OVER (PARTITION BY entity) AS newest
    FROM snapshot_rows
)
WHERE header IS NOT NULL
GROUP BY entity, header
