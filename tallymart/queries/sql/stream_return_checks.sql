-- Each identified return with the purchases of the 90 days up to it.
WITH lines AS {{exact_lines}}
SELECT
    refund.line_seq AS return_seq,
    refund.customer_id,
    refund.stock_code,
    refund.invoice_date AS return_date,
    abs(refund.quantity)::DOUBLE AS return_units,
    count(sale.line_seq) AS purchase_lines,
    coalesce(sum(sale.quantity), 0)::DOUBLE AS units_bought,
    max(sale.invoice_date) AS last_sale_date,
    units_bought >= return_units AS is_covered
FROM lines AS refund LEFT JOIN lines AS sale
    ON sale.is_sale AND sale.customer_id = refund.customer_id AND sale.stock_code = refund.stock_code
    AND sale.invoice_date BETWEEN refund.invoice_date - 90 AND refund.invoice_date
WHERE refund.is_return AND refund.customer_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
