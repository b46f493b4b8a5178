-- The bronze lines that are missing from the conformed ones, with the first reason.
SELECT
    line_seq,
    if(line_seq IN (SELECT line_seq FROM {{transactions_base}}), 'quarantined', 'dropped') AS stage,
    CASE
        WHEN quantity IS NULL THEN 'quantity_null'
        WHEN quantity = 0 THEN 'quantity_zero'
        WHEN quantity > 0 AND unit_price <= 0 THEN 'price_not_positive'
        WHEN quantity > 0 AND unit_cost < 0 THEN 'cost_negative'
        WHEN invoice_no IS NULL THEN 'invoice_no_null'
        WHEN nullif(regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') IS NULL
            THEN 'stock_code_null'
        WHEN invoice_date IS NULL THEN 'invoice_date_null'
        WHEN unit_price IS NULL THEN 'unit_price_null'
        ELSE 'unit_cost_null'
    END AS reason,
    invoice_no,
    stock_code,
    invoice_date,
    sales
FROM {{enrich_lines}} ANTI JOIN {{conformed_transactions}} USING (line_seq)
