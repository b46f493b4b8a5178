-- The monthly country KPIs as a full build from the corrected lines gives them.
WITH corrected AS {{apply_line_corrections}}
SELECT * FROM (
    WITH invoice_lines AS (SELECT * FROM corrected)
    SELECT * FROM {{country_monthly_kpis}}
)
