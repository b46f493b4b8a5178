-- The five country-months with the largest returns.
SELECT
    row_number() OVER (ORDER BY returns_value DESC, country, year_month) AS rank_no,
    country, year_month, returns_value
FROM {{country_monthly_kpis}}
QUALIFY rank_no <= 5
