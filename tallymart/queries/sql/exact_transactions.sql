-- Silver transactions with quantities and amounts as decimals, so that sums are exact.
SELECT * REPLACE (
    quantity::DECIMAL(28, 4) AS quantity,
    coalesce(sales, 0)::DECIMAL(28, 4) AS sales,
    coalesce(cogs, 0)::DECIMAL(28, 4) AS cogs,
    coalesce(gross_profit, 0)::DECIMAL(28, 4) AS gross_profit
)
FROM {{transactions_base}}
