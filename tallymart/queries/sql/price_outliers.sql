-- Sale lines priced beyond three times, or a third of, their product's median.
SELECT
    line_seq, invoice_no, stock_code, unit_price, median_price,
    if(unit_price > median_price, 'high', 'low') AS direction,
    unit_price / median_price AS price_ratio,
    quantity * (unit_price - median_price) AS sales_at_stake
FROM {{conformed_transactions}} JOIN {{dim_product}} USING (stock_code)
WHERE is_sale AND median_price > 0 AND (
    unit_price::DECIMAL(28, 4) > 3 * median_price::DECIMAL(28, 4)
    OR 3 * unit_price::DECIMAL(28, 4) < median_price::DECIMAL(28, 4)
)
