-- The company's monthly net sales against the sum of its countries'.
WITH countries AS (
    SELECT year_month, sum(net_sales::DECIMAL(28, 4)) AS summed FROM {{country_monthly_kpis}} GROUP BY year_month
)
SELECT
    year_month,
    net_sales AS company_net_sales,
    summed::DOUBLE AS country_net_sales,
    abs(net_sales::DECIMAL(28, 4) - summed)::DOUBLE AS gap,
    coalesce(gap <= 1, false) AS ok
FROM {{company_monthly_kpis}} FULL JOIN countries USING (year_month)
