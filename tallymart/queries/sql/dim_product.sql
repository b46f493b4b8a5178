-- Description, selling period, prices and reach per product, returns included.
WITH lines AS (
    SELECT *, count(description) OVER (PARTITION BY stock_code, description) AS uses FROM {{transactions_base}}
)
SELECT
    stock_code,
    first(description ORDER BY uses DESC, description) AS description_mode,
    min(invoice_date) AS first_sold,
    max(invoice_date) AS last_sold,
    quantile_cont(unit_price, 0.5) AS median_price,
    quantile_cont(unit_price, 0.95) AS p95_price,
    count(DISTINCT customer_id) AS buyer_count_total,
    count(DISTINCT invoice_no) AS orders_total
FROM lines
GROUP BY stock_code
