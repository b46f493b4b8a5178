-- Each identified customer's status per month, by comparing every month with the one observed before it.
WITH active AS (
    SELECT customer_id, period, dense_rank() OVER (ORDER BY period) AS month_no, sum(sales)::DOUBLE AS net_sales
    FROM {{exact_lines}}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, period
), carried AS (
    SELECT customer_id, month_no + 1 AS month_no, net_sales FROM active
), months AS (
    SELECT DISTINCT month_no, period FROM active
)
SELECT
    customer_id,
    months.period,
    CASE
        WHEN active.net_sales IS NULL THEN 'churned'
        WHEN carried.net_sales IS NOT NULL THEN 'retained'
        WHEN month_no = min(month_no) OVER (PARTITION BY customer_id) THEN 'new'
        ELSE 'reactivated'
    END AS status,
    coalesce(active.net_sales, 0) AS net_sales,
    coalesce(carried.net_sales, 0) AS previous_net_sales
FROM active FULL JOIN carried USING (customer_id, month_no) JOIN months USING (month_no)
