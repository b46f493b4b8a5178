-- KPIs at all eight levels of month, country and ABC class.
SELECT
    year_month,
    country,
    abc,
    count(DISTINCT invoice_no) FILTER (is_sale) AS orders,
    count(DISTINCT customer_id) FILTER (is_sale) AS customers,
    sum(if(is_return, 0, sales))::DOUBLE AS gmv,
    abs(sum(if(is_return, sales, 0)))::DOUBLE AS returns_value,
    sum(sales)::DOUBLE AS net_sales,
    sum(gross_profit)::DOUBLE AS gp_net,
    coalesce(net_sales / nullif(orders, 0), 0) AS aov,
    coalesce(gp_net / nullif(net_sales, 0), 0) AS gross_margin_pct
FROM {{exact_lines}} JOIN {{product_abc}} USING (stock_code)
GROUP BY CUBE (year_month, country, abc)
HAVING count(*) > 0
