-- uses: priced_rows
SELECT * FROM priced_rows WHERE fact_name = 'usage'
