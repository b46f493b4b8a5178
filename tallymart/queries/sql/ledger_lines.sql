-- The branch ledger rows that meet the transactions contract, typed.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM branch_ledger),
failing AS (SELECT row_no FROM {{ledger_values}} WHERE is_blank OR NOT is_readable),
sound AS MATERIALIZED (SELECT * FROM numbered ANTI JOIN failing USING (row_no))
SELECT
    invoice_no,
    upper(replace(
        nullif(regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), 'ß', 'SS'
    )) AS stock_code,
    nullif(regexp_replace(description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS description,
    invoice_date[:10]::DATE AS invoice_date,
    COLUMNS(['quantity', 'unit_price', 'unit_cost', 'sales', 'cogs'])::DOUBLE,
    sound.quantity::DOUBLE < 0 AS is_return
FROM sound
