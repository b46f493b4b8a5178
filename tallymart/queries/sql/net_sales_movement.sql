-- Each month's change in net sales by customer status.
WITH changes AS (
    SELECT period, status, net_sales::DECIMAL(28, 4) AS sales, previous_net_sales::DECIMAL(28, 4) AS earlier
    FROM {{customer_status_changes}}
)
SELECT
    period,
    sum(earlier)::DOUBLE AS opening,
    sum(if(status = 'new', sales, 0))::DOUBLE AS new_sales,
    sum(if(status = 'reactivated', sales, 0))::DOUBLE AS reactivated_sales,
    sum(if(status = 'retained' AND sales > earlier, sales - earlier, 0))::DOUBLE AS expansion,
    sum(if(status = 'retained' AND sales < earlier, earlier - sales, 0))::DOUBLE AS contraction,
    sum(if(status = 'churned', earlier, 0))::DOUBLE AS churned_sales,
    sum(sales)::DOUBLE AS closing
FROM changes
GROUP BY period
