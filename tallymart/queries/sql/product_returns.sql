-- Returns against sales per product, for a table named lines.
WITH counted AS (
    SELECT *, count(description) OVER (PARTITION BY stock_code, description) AS uses FROM lines
), totals AS (
    SELECT
        stock_code,
        first(description ORDER BY uses DESC, description) AS description,
        min(invoice_date) FILTER (is_return) AS first_return,
        max(invoice_date) FILTER (is_return) AS last_return,
        sum(if(is_return, 0, quantity))::DOUBLE AS units_sold,
        sum(if(is_return, 0, sales))::DOUBLE AS gmv,
        sum(if(is_return, abs(quantity), 0))::DOUBLE AS return_units_abs,
        sum(if(is_return, abs(sales), 0))::DOUBLE AS returns_value,
        sum(if(is_return, abs(cogs), 0))::DOUBLE AS returns_cogs
    FROM counted
    GROUP BY stock_code
)
SELECT
    stock_code,
    units_sold,
    round_even(gmv * 100, 0) / 100 AS gmv,
    return_units_abs,
    round_even(returns_value * 100, 0) / 100 AS returns_value,
    round_even(returns_cogs * 100, 0) / 100 AS returns_cogs,
    first_return,
    last_return,
    description,
    round_even(coalesce(return_units_abs / nullif(units_sold, 0), 0) * 10000, 0) / 10000 AS return_rate_units,
    round_even(coalesce(returns_value / nullif(gmv, 0), 0) * 10000, 0) / 10000 AS return_rate_value
FROM totals
