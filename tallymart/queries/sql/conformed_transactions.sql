-- The complete transactions, with a default country.
SELECT * REPLACE (
    coalesce(nullif(regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), 'Unspecified')
    AS country
)
FROM {{transactions_base}}
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
