-- ABC classes within each quarter.
WITH parts AS (
    SELECT
        date_trunc('quarter', invoice_date)::DATE AS quarter_start,
        stock_code,
        round_even(sum(sales)::DOUBLE * 100, 0) / 100 AS net_sales,
        greatest(net_sales, 0)::DECIMAL(28, 4) AS part
    FROM {{exact_lines}}
    GROUP BY quarter_start, stock_code
), classed AS (
    SELECT
        * EXCLUDE (part),
        coalesce(
            sum(part) OVER (PARTITION BY quarter_start ORDER BY net_sales DESC, stock_code)
            / nullif(sum(part) OVER (PARTITION BY quarter_start), 0),
            0
        ) AS cum_share_net_sales,
        CASE WHEN cum_share_net_sales <= 0.80 THEN 'A' WHEN cum_share_net_sales <= 0.95 THEN 'B' ELSE 'C' END AS abc
    FROM parts
)
SELECT classed.*, earlier.abc AS previous_abc
FROM classed LEFT JOIN classed AS earlier
    ON earlier.stock_code = classed.stock_code AND earlier.quarter_start + INTERVAL 3 MONTH = classed.quarter_start
