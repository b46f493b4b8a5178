-- Each customer's spells in a country, with the lines dated within them.
WITH lines AS (SELECT * FROM {{exact_lines}} WHERE customer_id IS NOT NULL),
days AS (
    SELECT customer_id, invoice_date, country
    FROM lines
    WHERE country <> 'Unspecified'
    GROUP BY customer_id, invoice_date, country
    QUALIFY row_number() OVER (PARTITION BY customer_id, invoice_date ORDER BY count(*) DESC, country) = 1
),
starts AS (
    SELECT customer_id, invoice_date AS valid_from, country
    FROM days
    QUALIFY country <> lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_date)
    UNION ALL
    SELECT customer_id, first_day, coalesce(first_country, 'Unspecified')
    FROM (SELECT customer_id, min(invoice_date) AS first_day FROM lines GROUP BY ALL)
    LEFT JOIN (SELECT customer_id, arg_min(country, invoice_date) AS first_country FROM days GROUP BY ALL)
    USING (customer_id)
),
versions AS (
    SELECT *, row_number() OVER spells AS version_no, lead(valid_from) OVER spells AS valid_to
    FROM starts
    WINDOW spells AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    customer_id, version_no, versions.country, valid_from, valid_to, valid_to IS NULL AS is_current,
    count(*) AS line_count, sum(sales)::DOUBLE AS net_sales
FROM versions JOIN lines USING (customer_id)
WHERE invoice_date >= valid_from AND (valid_to IS NULL OR invoice_date < valid_to)
GROUP BY ALL
