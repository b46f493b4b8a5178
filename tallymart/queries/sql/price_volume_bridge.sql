-- Each month's products set against those of the month with sales before it.
WITH sold AS (
    SELECT
        stock_code,
        period,
        dense_rank() OVER (ORDER BY period) AS month_no,
        sum(quantity) AS units,
        sum(sales) AS amount,
        amount / nullif(units, 0) AS price
    FROM {{exact_lines}}
    WHERE is_sale
    GROUP BY stock_code, period
), earlier AS (
    SELECT * REPLACE (month_no + 1 AS month_no) FROM sold
)
SELECT
    max(sold.period) AS period,
    sum(earlier.amount)::DOUBLE AS previous_gmv,
    coalesce(sum((sold.units - earlier.units) * earlier.price), 0) AS volume_effect,
    coalesce(sum((sold.price - earlier.price) * sold.units), 0) AS price_effect,
    sum(if(earlier.amount IS NULL, sold.amount, 0))::DOUBLE AS gained,
    sum(if(sold.amount IS NULL, earlier.amount, 0))::DOUBLE AS lost,
    sum(sold.amount)::DOUBLE AS gmv
FROM sold FULL JOIN earlier USING (stock_code, month_no)
GROUP BY month_no
HAVING previous_gmv IS NOT NULL AND gmv IS NOT NULL
