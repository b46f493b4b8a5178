-- Totals per invoice number, apart for its sale lines and its return lines.
SELECT
    is_return,
    invoice_no,
    min(invoice_date) AS invoice_date,
    first(customer_id ORDER BY line_seq) FILTER (customer_id IS NOT NULL) AS customer_id,
    first(country ORDER BY line_seq) FILTER (country IS NOT NULL) AS country,
    count(DISTINCT stock_code) AS items_count,
    sum(quantity)::DOUBLE AS qty_total,
    sum(sales)::DOUBLE AS sales_total,
    sum(cogs)::DOUBLE AS cogs_total,
    sum(gross_profit)::DOUBLE AS gross_profit_total,
    min(year_month) AS year_month
FROM {{exact_transactions}}
WHERE invoice_no IS NOT NULL
GROUP BY is_return, invoice_no
