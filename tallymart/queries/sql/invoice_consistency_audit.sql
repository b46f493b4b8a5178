-- Invoices whose lines disagree.
SELECT
    invoice_no,
    count(*) FILTER (is_sale) AS sale_line_count,
    count(*) FILTER (is_return) AS return_line_count,
    count(DISTINCT customer_id) AS customers,
    count(*) - count(customer_id) AS anonymous_lines,
    count(DISTINCT country) AS countries,
    count(DISTINCT invoice_date) AS invoice_days,
    count(DISTINCT year_month) AS invoice_months
FROM {{conformed_transactions}}
GROUP BY invoice_no
HAVING count(DISTINCT (customer_id, country, invoice_date, is_return)) > 1
