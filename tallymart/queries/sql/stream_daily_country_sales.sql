-- Daily sales per country, with late lines apart.
WITH lines AS (
    SELECT conformed.*, received_at::DATE - conformed.invoice_date > 2 AS is_late
    FROM {{exact_lines}} AS conformed JOIN invoice_lines USING (line_seq)
)
SELECT
    invoice_date,
    country,
    count(*) FILTER (NOT is_late) AS line_count,
    sum(if(NOT is_late AND is_sale, sales, 0))::DOUBLE AS gmv,
    abs(sum(if(NOT is_late AND is_return, sales, 0)))::DOUBLE AS returns_value,
    sum(if(NOT is_late, sales, 0))::DOUBLE AS net_sales,
    count(*) FILTER (is_late) AS late_lines,
    sum(if(is_late, sales, 0))::DOUBLE AS late_net_sales
FROM lines
GROUP BY invoice_date, country
