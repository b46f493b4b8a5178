-- The part of the customer snapshot that the stream maintains.
SELECT customer_id, first_purchase, last_purchase, orders, gmv, net_sales, recency_days, recency_bucket AS churn_risk
FROM {{customer_snapshot}}
