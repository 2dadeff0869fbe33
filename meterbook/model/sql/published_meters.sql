-- Each operation's meter by the published list alone.
SELECT lower(regexp_replace(operation_name, '[^a-zA-Z]', '', 'g')) AS operation_key,
    min(lower(regexp_replace(
        replace(billing_meter, 'Operations via API', 'Operations via Proxy'), '[^a-zA-Z]', '', 'g'
    ))) AS meter_key
FROM meter_list
WHERE operation_name IS NOT NULL AND billing_meter IS NOT NULL
GROUP BY 1
