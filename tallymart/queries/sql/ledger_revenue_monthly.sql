-- The gross-to-net bridge of the ledger, with recomputed amounts.
WITH lines AS (
    SELECT * REPLACE (
        (round_even(quantity * unit_price * 10000, 0) / 10000)::DECIMAL(28, 4) AS sales,
        (round_even(quantity * unit_cost * 10000, 0) / 10000)::DECIMAL(28, 4) AS cogs
    )
    FROM {{ledger_lines}}
)
SELECT * FROM {{revenue_bridge}}
