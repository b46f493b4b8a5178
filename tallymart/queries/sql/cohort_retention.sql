-- Each cohort in every calendar month from its first to the last of the data.
WITH lines AS (
    SELECT *, min(period) OVER (PARTITION BY customer_id) AS joined, max(period) OVER () AS last_month
    FROM {{exact_lines}}
    WHERE customer_id IS NOT NULL
), calendar AS (
    SELECT
        joined,
        count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', joined, max(last_month)))) AS age_months
    FROM lines
    GROUP BY joined
), cells AS (
    SELECT
        joined,
        date_diff('month', joined, period) AS age_months,
        count(DISTINCT customer_id) AS active,
        sum(sales) AS sales
    FROM lines
    GROUP BY ALL
)
SELECT
    strftime(joined, '%Y-%m') AS cohort,
    age_months,
    cohort_size,
    coalesce(active, 0) AS active_customers,
    active_customers / cohort_size AS retention_rate,
    coalesce(sales, 0)::DOUBLE AS net_sales,
    sum(sales) OVER (PARTITION BY joined ORDER BY age_months) / cohort_size AS cum_net_sales_per_customer
FROM calendar LEFT JOIN cells USING (joined, age_months)
