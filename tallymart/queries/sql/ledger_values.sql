-- One row per branch ledger row and required column, with whether its value is blank and whether it is readable.
WITH cells AS (
    SELECT
        row_no,
        unnest([
            'invoice_no', 'stock_code', 'invoice_date', 'quantity', 'unit_price', 'unit_cost',
            'sales', 'cogs', 'gross_profit'
        ]) AS column_name,
        unnest([
            invoice_no, stock_code, invoice_date, quantity, unit_price, unit_cost, sales, cogs, gross_profit
        ]) AS cell
    FROM numbered
)
SELECT
    *,
    nullif(regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') IS NULL AS is_blank,
    CASE
        WHEN column_name IN ('invoice_no', 'stock_code') THEN true
        WHEN column_name = 'invoice_date'
            THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND try_cast(cell[:10] AS DATE) IS NOT NULL
        ELSE regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
    END AS is_readable
FROM cells
