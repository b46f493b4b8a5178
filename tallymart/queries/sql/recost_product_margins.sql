-- Monthly product margins at the cost estimate in force on each line's day.
WITH estimates AS (
    SELECT
        upper(replace(
            nullif(regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), 'ß', 'SS'
        )) AS code,
        valid_from,
        round_even(arg_max(unit_cost, estimate_id) * 100, 0) / 100 AS estimate
    FROM cost_estimates
    WHERE isfinite(unit_cost) AND unit_cost >= 0 AND valid_from IS NOT NULL
    GROUP BY code, valid_from
), lines AS (
    SELECT *, (round_even(quantity * coalesce(estimate, unit_cost) * 10000, 0) / 10000)::DECIMAL(28, 4) AS restated
    FROM {{conformed_transactions}} ASOF LEFT JOIN estimates ON stock_code = code AND invoice_date >= valid_from
)
SELECT
    stock_code,
    year_month,
    count(*) AS line_count,
    count(estimate) AS recosted_lines,
    sum(sales::DECIMAL(28, 4))::DOUBLE AS net_sales,
    sum(cogs::DECIMAL(28, 4))::DOUBLE AS cogs_net,
    sum(restated)::DOUBLE AS cogs_restated,
    sum(sales::DECIMAL(28, 4) - restated)::DOUBLE AS gp_restated,
    coalesce(gp_restated / nullif(net_sales, 0), 0) AS margin_restated
FROM lines
GROUP BY stock_code, year_month
