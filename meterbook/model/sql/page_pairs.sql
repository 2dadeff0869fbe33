-- The keyed pair in every table row of every page, in the wording of the bill.
-- uses: html_tables_union
SELECT *, lower(regexp_replace(operation_name, '[^a-zA-Z]', '', 'g')) AS operation_key,
    lower(regexp_replace(billing_meter, '[^a-zA-Z]', '', 'g')) AS meter_key
FROM (
    SELECT page_id, operation_name,
        replace(billing_meter, 'Operations via API', 'Operations via Proxy') AS billing_meter
    FROM html_tables_union
)
