-- Every number of the four monthly KPI tables, one per row.
SELECT 'company_monthly_kpis' AS table_name, *
FROM (
    SELECT year_month, NULL::VARCHAR AS entity, COLUMNS(* EXCLUDE (period, year_month))::DOUBLE
    FROM {{company_monthly_kpis}}
) UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (year_month, entity))))
UNION ALL
SELECT 'country_monthly_kpis' AS table_name, *
FROM (
    SELECT year_month, country AS entity, COLUMNS(* EXCLUDE (period, year_month, country))::DOUBLE
    FROM {{country_monthly_kpis}}
) UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (year_month, entity))))
UNION ALL
SELECT 'product_monthly_kpis' AS table_name, *
FROM (
    SELECT
        year_month, stock_code AS entity, COLUMNS(* EXCLUDE (period, year_month, stock_code, description_mode))::DOUBLE
    FROM {{product_monthly_kpis}}
) UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (year_month, entity))))
UNION ALL
SELECT 'customer_monthly_kpis' AS table_name, *
FROM (
    SELECT year_month, customer_id AS entity, COLUMNS(* EXCLUDE (period, year_month, customer_id))::DOUBLE
    FROM {{customer_monthly_kpis}}
) UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (year_month, entity))))
