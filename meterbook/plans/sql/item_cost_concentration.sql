-- uses: priced_usage
WITH items AS (
    SELECT sum(row_cost) AS own FROM priced_usage GROUP BY workspace_id, item_kind, item_name
), ranked AS (
    SELECT count(*) OVER costliest AS item_count, sum(own) OVER costliest AS cost,
        sum(own) OVER () AS whole
    FROM items
    WINDOW costliest AS (ORDER BY own DESC ROWS UNBOUNDED PRECEDING)
), cuts AS (
    SELECT p::INT AS top_percent, (p * (SELECT count(*) FROM items) + 99) // 100 AS item_count
    FROM range(1, 101) AS percents(p)
)
SELECT top_percent, item_count, cost, cost / nullif(whole, 0) AS share
FROM cuts
JOIN ranked USING (item_count)
