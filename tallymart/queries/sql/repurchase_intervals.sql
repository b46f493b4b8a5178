-- The gaps between each identified customer's purchase days.
WITH days AS (
    SELECT DISTINCT customer_id, invoice_date FROM {{conformed_transactions}} WHERE is_sale
), gaps AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS gap,
        max(invoice_date) OVER () AS latest_sale
    FROM days
)
SELECT
    customer_id,
    count(*) AS purchase_days,
    list(gap ORDER BY invoice_date)[2] AS days_to_second,
    avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days,
    max(gap) AS max_gap_days,
    max(latest_sale) - max(invoice_date) AS recency_days,
    recency_days > max_gap_days AS is_overdue
FROM gaps
WHERE customer_id IS NOT NULL
GROUP BY customer_id
