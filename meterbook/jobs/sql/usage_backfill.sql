-- uses: usage_ingest, usage_daily
SELECT * FROM usage_ingest WHERE usage_date NOT BETWEEN DATE '2024-12-01' AND DATE '2025-01-31'
UNION ALL
SELECT * FROM usage_daily WHERE usage_date BETWEEN DATE '2024-12-01' AND DATE '2025-01-31'
