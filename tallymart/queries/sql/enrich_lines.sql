-- Every raw line, typed and priced.
WITH typed AS (
    SELECT
        line_seq,
        nullif(invoice_no, '') AS invoice_no,
        nullif(stock_code, '') AS stock_code,
        nullif(description, '') AS description,
        CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
        invoice_date::DATE AS invoice_date,
        CASE WHEN isfinite(unit_price) THEN round_even(unit_price * 100, 0) / 100 + 0 END AS unit_price,
        nullif(customer_id, '') AS customer_id,
        nullif(country, '') AS country,
        CASE WHEN isfinite(margin_pct) THEN round_even(margin_pct * 100, 0) / 100 + 0 END AS margin_pct,
        CASE WHEN isfinite(unit_cost) THEN round_even(unit_cost * 100, 0) / 100 + 0 END AS unit_cost
    FROM invoice_lines
)
SELECT
    *,
    quantity * unit_price AS sales,
    quantity * unit_cost AS cogs,
    sales - cogs AS gross_profit,
    coalesce(quantity < 0, false) AS is_return,
    gross_profit / nullif(sales, 0) AS gross_margin_pct
FROM typed
