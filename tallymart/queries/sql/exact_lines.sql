-- Conformed transactions with quantities and amounts as decimals, so that sums are exact.
SELECT
    * REPLACE (
        quantity::DECIMAL(28, 4) AS quantity,
        sales::DECIMAL(28, 4) AS sales,
        cogs::DECIMAL(28, 4) AS cogs,
        gross_profit::DECIMAL(28, 4) AS gross_profit
    ),
    date_trunc('month', invoice_date)::DATE AS period
FROM {{conformed_transactions}}
