-- The monthly figures that differ between a build from the raw lines and one from the corrected lines.
WITH corrected AS {{apply_line_corrections}},
published AS {{monthly_figures}},
restated AS (
    WITH invoice_lines AS (SELECT * FROM corrected)
    SELECT * FROM {{monthly_figures}}
)
SELECT
    table_name, year_month, entity, column_name,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END AS change_type,
    max(figure) FILTER (NOT is_new) AS old_value,
    max(figure) FILTER (is_new) AS new_value
FROM (SELECT *, false AS is_new FROM published UNION ALL SELECT *, true FROM restated)
GROUP BY table_name, year_month, entity, column_name
HAVING old_value IS DISTINCT FROM new_value
