-- Moves between segments, scoring the lines up to each quarter's end afresh.
WITH lines AS {{exact_lines}},
quarters AS (
    SELECT unnest(generate_series(
        date_trunc('quarter', min(invoice_date)), max(invoice_date), INTERVAL 3 MONTH
    ))::DATE AS as_of
    FROM lines
), profiles AS (
    SELECT
        as_of,
        customer_id,
        max(invoice_date) FILTER (is_sale) AS last_purchase,
        max(last_purchase) OVER (PARTITION BY as_of) - last_purchase AS recency_days,
        count(DISTINCT invoice_no) FILTER (is_sale) AS frequency,
        sum(sales) AS monetary
    FROM quarters JOIN lines ON invoice_date < as_of + INTERVAL 3 MONTH
    GROUP BY as_of, customer_id
), moves AS (
    SELECT
        as_of AS quarter_start,
        lag(segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY as_of) AS from_segment,
        segment AS to_segment
    FROM {{scored_profiles}}
    WHERE customer_id IS NOT NULL
)
SELECT *, count(*) AS customers, customers / sum(customers) OVER (PARTITION BY quarter_start, from_segment) AS share
FROM moves
GROUP BY quarter_start, from_segment, to_segment
