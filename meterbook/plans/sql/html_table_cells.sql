WITH page_tables AS (
    SELECT page_id, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>', '', 'g'),
        '(?is)<table\b[^>]*>(.*?)</table\s*>', 1
    ) AS found
    FROM doc_pages
), table_rows AS (
    SELECT page_id, generate_subscripts(found, 1) - 1 AS table_index,
        regexp_extract_all(unnest(found), '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS found
    FROM page_tables
), row_cells AS (
    SELECT page_id, table_index, generate_subscripts(found, 1) - 1 AS row_index,
        regexp_extract_all(unnest(found), '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1) AS found
    FROM table_rows
), untagged AS (
    SELECT page_id, table_index, row_index, generate_subscripts(found, 1) - 1 AS cell_index,
        regexp_replace(unnest(found), '<[^>]*>', ' ', 'g') AS cell
    FROM row_cells
)
SELECT page_id, table_index::INT AS table_index, row_index::INT AS row_index,
    cell_index::INT AS cell_index,
    cell.replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#39;', '''').replace('&amp;', '&').regexp_replace('\s+', ' ', 'g').trim(' ')
        AS cell_text
FROM untagged
