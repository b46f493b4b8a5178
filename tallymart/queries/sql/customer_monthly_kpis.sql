-- KPIs per customer and month.
WITH compared AS (
    SELECT
        *,
        if(customer_id IS NULL, NULL, lag(net_sales) OVER (PARTITION BY customer_id ORDER BY year_month)) AS previous
    FROM {{customer_activity}}
)
SELECT
    customer_id,
    (year_month || '-01')::DATE AS period,
    year_month,
    orders,
    round_even(items_sold * 100, 0) / 100 AS items_sold,
    round_even(gmv * 100, 0) / 100 AS gmv,
    round_even(returns_value * 100, 0) / 100 AS returns_value,
    round_even(net_sales * 100, 0) / 100 AS net_sales,
    round_even(cogs_net * 100, 0) / 100 AS cogs_net,
    round_even(gp_net * 100, 0) / 100 AS gp_net,
    round_even(coalesce(net_sales / nullif(orders, 0), 0) * 100, 0) / 100 AS aov,
    round_even(coalesce(gp_net / nullif(net_sales, 0), 0) * 10000, 0) / 10000 AS gross_margin_pct,
    round_even((net_sales / nullif(previous, 0) - 1) * 10000, 0) / 10000 AS net_sales_mom
FROM compared
