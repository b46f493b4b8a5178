-- The customer mart.
SELECT
    profile.customer_id, first_purchase, last_purchase, recency_days, recency_bucket, recency_bucket AS churn_risk,
    gmv, returns_value, net_sales, cogs_net, gross_profit_net, orders, items_sold, aov, frequency, monetary,
    gross_margin_pct, r_score, f_score, m_score, rfm_score, clv_monthly_avg, clv_12m_est
FROM {{customer_snapshot}} AS profile
JOIN {{rfm_segments}} AS scores ON profile.customer_id IS NOT DISTINCT FROM scores.customer_id
LEFT JOIN {{customer_clv}} AS clv ON profile.customer_id = clv.customer_id
