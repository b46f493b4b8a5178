-- Products classed by their running share of net sales.
WITH parts AS (
    SELECT stock_code, net_sales, greatest(net_sales, 0)::DECIMAL(28, 4) AS part FROM {{product_kpis}}
), shares AS (
    SELECT
        stock_code,
        coalesce(sum(part) OVER (ORDER BY net_sales DESC, stock_code) / nullif(sum(part) OVER (), 0), 0) AS share
    FROM parts
)
SELECT
    stock_code,
    CASE WHEN share <= 0.80 THEN 'A' WHEN share <= 0.95 THEN 'B' ELSE 'C' END AS abc,
    share AS cum_share_net_sales
FROM shares
