-- The monthly company KPIs added up as they are shown.
WITH totals AS (
    SELECT
        min(year_month) AS first_period,
        max(year_month) AS last_period,
        count(*) AS months,
        sum(orders)::BIGINT AS orders,
        sum(customers)::BIGINT AS customers,
        sum(items_sold::DECIMAL(28, 4))::DOUBLE AS items_sold,
        sum(gmv::DECIMAL(28, 4))::DOUBLE AS gmv,
        sum(returns_value::DECIMAL(28, 4))::DOUBLE AS returns_value,
        sum(net_sales::DECIMAL(28, 4))::DOUBLE AS net_sales,
        sum(cogs_net::DECIMAL(28, 4))::DOUBLE AS cogs_net,
        sum(gp_net::DECIMAL(28, 4))::DOUBLE AS gp_net
    FROM {{company_monthly_kpis}}
)
SELECT *, round_even(coalesce(gp_net / nullif(net_sales, 0), 0) * 10000, 0) / 10000 AS gross_margin_pct FROM totals
