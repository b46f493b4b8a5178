-- Returns against sales per product.
WITH lines AS {{exact_lines}}
SELECT * FROM {{product_returns}}
