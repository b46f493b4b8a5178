-- The regression of log quantity on log price per product.
WITH observations AS (
    SELECT stock_code, unit_price, ln(quantity) AS y, ln(unit_price) AS x FROM {{conformed_transactions}} WHERE is_sale
)
SELECT
    stock_code,
    count(*) AS line_count,
    count(DISTINCT unit_price) AS price_count,
    if(min(y) = max(y), 0, regr_slope(y, x)) AS elasticity,
    if(min(y) = max(y), min(y), regr_intercept(y, x)) AS intercept,
    if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM observations
GROUP BY stock_code
HAVING line_count >= 30 AND price_count >= 2
