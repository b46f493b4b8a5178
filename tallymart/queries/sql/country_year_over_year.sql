-- Monthly and year-to-date net sales per country, against the year before.
WITH months AS (
    SELECT country, period, sum(sales) AS sales, max(period) OVER () AS last_month
    FROM {{exact_lines}}
    GROUP BY country, period
), calendar AS (
    SELECT country, unnest(generate_series(min(period), max(last_month), INTERVAL 1 MONTH))::DATE AS period
    FROM months
    GROUP BY country
), filled AS (
    SELECT
        country,
        period,
        coalesce(sales, 0)::DOUBLE AS net_sales,
        (sum(coalesce(sales, 0)) OVER (PARTITION BY country, year(period) ORDER BY period))::DOUBLE AS ytd_net_sales
    FROM calendar LEFT JOIN months USING (country, period)
)
SELECT
    filled.*,
    earlier.net_sales AS prior_net_sales,
    earlier.ytd_net_sales AS prior_ytd_net_sales,
    CASE
        WHEN prior_net_sales > 0 THEN (filled.net_sales - prior_net_sales)::DECIMAL(28, 4) / prior_net_sales
    END AS net_sales_yoy
FROM filled LEFT JOIN filled AS earlier
    ON earlier.country = filled.country AND earlier.period + INTERVAL 12 MONTH = filled.period
