-- The churn risk band of each customer.
SELECT customer_id, last_purchase, recency_days, recency_bucket AS churn_risk FROM {{customer_snapshot}}
