-- Returns against sales per product, from the ledger's booked amounts.
WITH lines AS (
    SELECT * REPLACE (
        (round_even(quantity * 10000, 0) / 10000)::DECIMAL(28, 4) AS quantity,
        (round_even(sales * 10000, 0) / 10000)::DECIMAL(28, 4) AS sales,
        (round_even(cogs * 10000, 0) / 10000)::DECIMAL(28, 4) AS cogs
    )
    FROM {{ledger_lines}}
)
SELECT * FROM {{product_returns}}
