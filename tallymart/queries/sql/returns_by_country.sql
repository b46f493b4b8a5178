-- Returns against sales per country.
WITH totals AS (
    SELECT
        country,
        count(DISTINCT invoice_no) FILTER (is_sale) AS orders,
        count(DISTINCT customer_id) FILTER (is_sale) AS buyers,
        count(DISTINCT invoice_no) FILTER (is_return) AS credit_notes,
        sum(if(is_return, 0, quantity))::DOUBLE AS units_sold,
        sum(if(is_return, 0, sales))::DOUBLE AS gmv,
        sum(if(is_return, abs(quantity), 0))::DOUBLE AS return_units_abs,
        sum(if(is_return, abs(sales), 0))::DOUBLE AS returns_value,
        sum(if(is_return, abs(cogs), 0))::DOUBLE AS returns_cogs
    FROM {{exact_lines}}
    GROUP BY country
)
SELECT
    country,
    units_sold,
    round_even(gmv * 100, 0) / 100 AS gmv,
    orders,
    buyers,
    return_units_abs,
    round_even(returns_value * 100, 0) / 100 AS returns_value,
    round_even(returns_cogs * 100, 0) / 100 AS returns_cogs,
    credit_notes,
    round_even(coalesce(return_units_abs / nullif(units_sold, 0), 0) * 10000, 0) / 10000 AS return_rate_units,
    round_even(coalesce(returns_value / nullif(gmv, 0), 0) * 10000, 0) / 10000 AS return_rate_value
FROM totals
