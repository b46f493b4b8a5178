-- Groups of lines that are copies of each other.
SELECT
    min(line_seq) AS first_line_seq,
    invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id,
    count(*) AS copies,
    (copies - 1) * quantity * unit_price AS excess_sales
FROM {{conformed_transactions}}
GROUP BY invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id
HAVING copies > 1
