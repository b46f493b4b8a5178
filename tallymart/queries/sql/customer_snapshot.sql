-- The lifetime profile of each customer.
SELECT
    customer_id,
    min(invoice_date) FILTER (is_sale) AS first_purchase,
    max(invoice_date) FILTER (is_sale) AS last_purchase,
    count(DISTINCT invoice_no) FILTER (is_sale) AS orders,
    sum(if(is_return, 0, quantity))::DOUBLE AS items_sold,
    sum(if(is_return, 0, sales))::DOUBLE AS gmv,
    abs(sum(if(is_return, sales, 0)))::DOUBLE AS returns_value,
    sum(sales)::DOUBLE AS net_sales,
    sum(cogs)::DOUBLE AS cogs_net,
    sum(gross_profit)::DOUBLE AS gross_profit_net,
    max(last_purchase) OVER () - last_purchase AS recency_days,
    CASE
        WHEN recency_days <= 30 THEN 'Low'
        WHEN recency_days <= 90 THEN 'Medium'
        WHEN recency_days <= 180 THEN 'High'
        WHEN recency_days > 180 THEN 'Very High'
    END AS recency_bucket,
    orders::DOUBLE AS frequency,
    net_sales AS monetary,
    coalesce(net_sales / nullif(orders, 0), 0) AS aov,
    coalesce(gross_profit_net / nullif(net_sales, 0), 0) AS gross_margin_pct
FROM {{exact_lines}}
GROUP BY customer_id
