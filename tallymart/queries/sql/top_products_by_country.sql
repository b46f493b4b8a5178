-- Each country's ten leading products by three measures.
WITH amounts AS (
    SELECT
        country,
        stock_code,
        unnest(['units_sold', 'net_sales', 'gp_net']) AS measure,
        unnest([sum(if(is_sale, quantity, 0)), sum(sales), sum(gross_profit)])::DOUBLE AS amount
    FROM {{exact_lines}}
    GROUP BY country, stock_code
)
SELECT
    country,
    measure,
    row_number() OVER (PARTITION BY country, measure ORDER BY amount DESC, stock_code) AS rank_no,
    stock_code, amount, description_mode, abc
FROM amounts JOIN {{dim_product}} USING (stock_code) JOIN {{product_abc}} USING (stock_code)
QUALIFY rank_no <= 10
