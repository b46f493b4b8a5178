-- Each identified customer's presence in the months observed.
WITH active AS (
    SELECT DISTINCT customer_id, year_month FROM {{conformed_transactions}} WHERE customer_id IS NOT NULL
), customers AS (
    SELECT customer_id, list(year_month) AS own, (SELECT list_sort(list(DISTINCT year_month)) FROM active) AS months
    FROM active
    GROUP BY customer_id
)
SELECT
    customer_id,
    array_to_string([if(list_contains(own, label), '1', '0') FOR label IN months], '') AS presence,
    len(own) AS active_months,
    list_min(own) AS first_month,
    list_max(own) AS last_month
FROM customers
