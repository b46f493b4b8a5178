-- Each country's ten identified customers with the largest net sales.
WITH accounts AS (
    SELECT
        country,
        customer_id,
        sum(sales)::DOUBLE AS net_sales,
        sum(gross_profit)::DOUBLE AS gp_net,
        count(DISTINCT invoice_no) FILTER (is_sale) AS orders,
        sum(sum(sales)) OVER (PARTITION BY country) AS whole
    FROM {{exact_lines}}
    GROUP BY country, customer_id
)
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY net_sales DESC, customer_id) AS rank_no,
    customer_id, net_sales, gp_net, orders,
    CASE WHEN whole > 0 THEN net_sales / whole END AS country_share,
    segment, churn_risk
FROM accounts JOIN {{rfm_segments}} USING (customer_id) JOIN {{churn_risk}} USING (customer_id)
QUALIFY rank_no <= 10
