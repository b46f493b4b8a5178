-- The checks of the branch ledger against the transactions contract.
WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM branch_ledger),
checked AS {{ledger_values}}
SELECT column_name, 'not_null' AS check_name, count(*) FILTER (is_blank) AS failures, NULL::VARCHAR AS example
FROM checked GROUP BY column_name
UNION ALL
SELECT
    column_name,
    'type',
    count(*) FILTER (NOT is_blank AND NOT is_readable),
    min(cell) FILTER (NOT is_blank AND NOT is_readable)
FROM checked GROUP BY column_name
UNION ALL
SELECT unnest(['is_return', 'year_month']), 'present', 1, NULL
