-- Company KPIs per month.
WITH totals AS (
    SELECT
        period,
        year_month,
        count(DISTINCT invoice_no) FILTER (is_sale) AS orders,
        count(DISTINCT customer_id) FILTER (is_sale) AS buyers,
        sum(if(is_return, 0, quantity))::DOUBLE AS units_sold,
        sum(if(is_return, 0, sales))::DOUBLE AS gmv,
        abs(sum(if(is_return, quantity, 0)))::DOUBLE AS return_units_abs,
        abs(sum(if(is_return, sales, 0)))::DOUBLE AS returns_value,
        sum(sales)::DOUBLE AS net_sales,
        sum(cogs)::DOUBLE AS cogs_net,
        sum(gross_profit)::DOUBLE AS gp_net
    FROM {{exact_lines}}
    GROUP BY period, year_month
), compared AS (
    SELECT *, lag(net_sales) OVER (ORDER BY period) AS previous FROM totals
)
SELECT
    period,
    year_month,
    orders,
    buyers AS customers,
    round_even(units_sold * 100, 0) / 100 AS items_sold,
    round_even(gmv * 100, 0) / 100 AS gmv,
    round_even(returns_value * 100, 0) / 100 AS returns_value,
    round_even(coalesce(returns_value / nullif(gmv, 0), 0) * 10000, 0) / 10000 AS return_rate_value,
    round_even(net_sales * 100, 0) / 100 AS net_sales,
    round_even(cogs_net * 100, 0) / 100 AS cogs_net,
    round_even(gp_net * 100, 0) / 100 AS gp_net,
    round_even(coalesce(gp_net / nullif(net_sales, 0), 0) * 10000, 0) / 10000 AS gross_margin_pct,
    round_even(coalesce(net_sales / nullif(previous, 0) - 1, 0) * 10000, 0) / 10000 AS net_sales_mom,
    round_even(coalesce(net_sales / nullif(orders, 0), 0) * 100, 0) / 100 AS aov
FROM compared
