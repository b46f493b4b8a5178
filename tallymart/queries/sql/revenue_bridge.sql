-- The gross-to-net bridge of a table named lines.
WITH totals AS (
    SELECT
        date_trunc('month', invoice_date)::DATE AS period,
        sum(if(is_return, 0, sales)) AS sold,
        sum(if(is_return, abs(sales), 0)) AS refunded,
        sum(if(is_return, 0, cogs)) AS spent,
        sum(if(is_return, abs(cogs), 0)) AS recovered,
        count(DISTINCT invoice_no) FILTER (NOT is_return) AS orders,
        count(DISTINCT invoice_no) FILTER (is_return) AS credit_notes,
        (sold - refunded)::DOUBLE AS net,
        (sold - refunded - spent + recovered)::DOUBLE AS profit
    FROM lines
    GROUP BY 1
)
SELECT
    period,
    strftime(period, '%Y-%m') AS year_month,
    round_even(sold::DOUBLE * 100, 0) / 100 AS sales_gross,
    round_even(refunded::DOUBLE * 100, 0) / 100 AS returns_gross,
    round_even(net * 100, 0) / 100 AS net_sales,
    round_even(spent::DOUBLE * 100, 0) / 100 AS cogs_sales,
    round_even(recovered::DOUBLE * 100, 0) / 100 AS cogs_returns,
    round_even((spent - recovered)::DOUBLE * 100, 0) / 100 AS net_cogs,
    round_even(profit * 100, 0) / 100 AS gross_profit,
    round_even(coalesce(profit / nullif(net, 0), 0) * 10000, 0) / 10000 AS margin_pct,
    round_even(coalesce(refunded::DOUBLE / nullif(sold::DOUBLE, 0), 0) * 10000, 0) / 10000 AS return_rate_pct,
    orders,
    credit_notes
FROM totals
