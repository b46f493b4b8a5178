-- The plausible bronze lines, with normalised keys.
SELECT
    * REPLACE (
        upper(replace(
            nullif(regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), 'ß', 'SS'
        )) AS stock_code,
        nullif(regexp_replace(description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS description,
        regexp_replace(
            nullif(regexp_replace(customer_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), '^([0-9]+)\.0$', '\1'
        ) AS customer_id
    ),
    NOT is_return AS is_sale,
    strftime(invoice_date, '%Y-%m') AS year_month
FROM {{enrich_lines}}
WHERE quantity < 0 OR (quantity > 0 AND coalesce(unit_price > 0, true) AND coalesce(unit_cost >= 0, true))
