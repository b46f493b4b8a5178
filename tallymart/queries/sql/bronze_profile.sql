-- Size, date range and suspect values of the bronze lines.
SELECT
    count(*) AS rows_total,
    count(*) - count(invoice_date) AS nulls_invoice_date,
    count(*) FILTER (quantity < 0) AS qty_negatives,
    count(*) FILTER (unit_price <= 0) AS prices_le_0,
    count(*) FILTER (unit_cost < 0) AS costs_lt_0,
    count(*) - count(customer_id) AS nulls_customer_id,
    min(invoice_date) AS min_date,
    max(invoice_date) AS max_date,
    count(*) - count(gross_profit) AS grossprofit_nans
FROM {{enrich_lines}}
