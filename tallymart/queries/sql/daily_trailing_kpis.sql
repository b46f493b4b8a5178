-- Every calendar day with the lines of its trailing 30 days.
WITH lines AS {{exact_lines}},
days AS (
    SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS today FROM lines
)
SELECT
    today AS invoice_date,
    sum(if(lines.invoice_date = today, sales, 0))::DOUBLE AS net_sales,
    coalesce(sum(sales), 0)::DOUBLE AS net_sales_30d,
    sum(if(is_sale, sales, 0))::DOUBLE AS gmv_30d,
    count(DISTINCT invoice_no) FILTER (is_sale) AS orders_30d,
    count(DISTINCT customer_id) FILTER (is_sale) AS customers_30d,
    coalesce(abs(sum(if(is_return, sales, 0)))::DOUBLE / nullif(gmv_30d, 0), 0) AS return_rate_value_30d
FROM days LEFT JOIN lines ON lines.invoice_date BETWEEN today - 29 AND today
GROUP BY today
