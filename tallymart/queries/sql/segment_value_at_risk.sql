-- Identified customers and their value by segment and churn risk.
WITH cells AS (
    SELECT
        segment,
        churn_risk,
        count(*) AS customers,
        sum(orders)::BIGINT AS orders,
        sum(net_sales::DECIMAL(28, 4))::DOUBLE AS net_sales,
        sum(gross_profit_net::DECIMAL(28, 4))::DOUBLE AS gross_profit_net,
        sum(clv_12m_est::DECIMAL(28, 4))::DOUBLE AS clv_12m_est,
        avg(recency_days) AS avg_recency_days
    FROM {{customer_kpis}} JOIN {{rfm_segments}} USING (customer_id)
    GROUP BY segment, churn_risk
)
SELECT
    *,
    customers / sum(customers) OVER () AS customer_share,
    coalesce(clv_12m_est / nullif(sum(clv_12m_est::DECIMAL(28, 4)) OVER (), 0), 0) AS clv_share
FROM cells
