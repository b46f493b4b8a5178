-- Customers per month and status.
SELECT
    period,
    count(*) FILTER (status <> 'churned') AS active_customers,
    count(*) FILTER (status = 'new') AS new_customers,
    count(*) FILTER (status = 'retained') AS retained,
    count(*) FILTER (status = 'reactivated') AS reactivated,
    count(*) FILTER (status = 'churned') AS churned
FROM {{customer_status_changes}}
GROUP BY period
