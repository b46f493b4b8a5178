-- Unrounded measures per customer and active month.
SELECT
    customer_id,
    year_month,
    count(DISTINCT invoice_no) FILTER (is_sale) AS orders,
    sum(if(is_return, 0, sales))::DOUBLE AS gmv,
    abs(sum(if(is_return, sales, 0)))::DOUBLE AS returns_value,
    sum(sales)::DOUBLE AS net_sales,
    sum(cogs)::DOUBLE AS cogs_net,
    sum(gross_profit)::DOUBLE AS gp_net,
    sum(if(is_return, 0, quantity))::DOUBLE AS items_sold
FROM {{exact_lines}}
GROUP BY customer_id, year_month
