-- Export rows with a cell for every header, and whether they belong to the newest export.
SELECT *, list_transform(
    headers, lambda h: replace(replace(string_split(h, '[')[-1], ']', ''), ' ', '')
) AS cell_names
FROM (SELECT *, taken_at = max(taken_at) OVER (PARTITION BY entity) AS newest FROM snapshot_rows)
WHERE len(headers) = len(cells)
