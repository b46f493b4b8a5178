-- Absolute returns per credit note.
SELECT
    invoice_no,
    min(invoice_date) AS invoice_date,
    first(customer_id ORDER BY line_seq) FILTER (customer_id IS NOT NULL) AS customer_id,
    first(country ORDER BY line_seq) AS country,
    count(DISTINCT stock_code) AS items_distinct,
    sum(abs(quantity))::DOUBLE AS return_units_abs,
    sum(abs(sales))::DOUBLE AS returns_value,
    sum(abs(cogs))::DOUBLE AS returns_cogs,
    min(period) AS period
FROM {{exact_lines}}
WHERE is_return
GROUP BY invoice_no
