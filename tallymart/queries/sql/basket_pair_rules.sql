-- Ordered pairs of products that share at least five baskets.
WITH items AS (
    SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM {{conformed_transactions}}
    WHERE is_sale
    GROUP BY invoice_no, stock_code
)
SELECT
    one.stock_code AS antecedent,
    other.stock_code AS consequent,
    count(*) AS pair_baskets,
    one.baskets AS antecedent_baskets,
    other.baskets AS consequent_baskets,
    pair_baskets / (SELECT count(DISTINCT invoice_no) FROM items) AS support,
    pair_baskets / antecedent_baskets AS confidence,
    confidence * (SELECT count(DISTINCT invoice_no) FROM items) / consequent_baskets AS lift
FROM items AS one JOIN items AS other ON one.invoice_no = other.invoice_no AND one.stock_code <> other.stock_code
GROUP BY antecedent, consequent, antecedent_baskets, consequent_baskets
HAVING pair_baskets >= 5
