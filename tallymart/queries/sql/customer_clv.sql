-- The mean of each identified customer's last three active months, projected over a year.
WITH latest AS (
    SELECT * FROM {{customer_activity}}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY year_month DESC) <= 3
)
SELECT
    customer_id,
    sum(net_sales::DECIMAL(28, 4)) / count(*) AS clv_monthly_avg,
    greatest(clv_monthly_avg, 0) * 12 AS clv_12m_est
FROM latest
GROUP BY customer_id
