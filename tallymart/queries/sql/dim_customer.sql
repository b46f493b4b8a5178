-- Lifetime totals per customer; the ratios use the rounded totals.
WITH lines AS (
    SELECT *, count(country) OVER (PARTITION BY customer_id, country) AS country_lines FROM {{exact_transactions}}
), totals AS (
    SELECT
        customer_id,
        min(invoice_date) AS first_purchase,
        max(invoice_date) AS last_purchase,
        first(country ORDER BY country_lines DESC, country) AS country_mode,
        round_even(sum(sales)::DOUBLE * 100, 0) / 100 AS net_sales_total,
        round_even(sum(cogs)::DOUBLE * 100, 0) / 100 AS cogs_total,
        round_even(sum(gross_profit)::DOUBLE * 100, 0) / 100 AS gp_total,
        count(DISTINCT invoice_no) FILTER (is_sale) AS orders_total
    FROM lines
    GROUP BY customer_id
)
SELECT
    *,
    round_even(coalesce(net_sales_total / nullif(orders_total, 0), 0) * 100, 0) / 100 AS aov_lifetime,
    round_even(gp_total / nullif(net_sales_total, 0) * 10000, 0) / 10000 AS gross_margin_pct,
    last_purchase - first_purchase AS tenure_days,
    max(last_purchase) OVER () - last_purchase AS recency_days
FROM totals
