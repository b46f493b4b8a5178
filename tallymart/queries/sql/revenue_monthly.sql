-- The gross-to-net bridge of the conformed lines.
WITH lines AS {{exact_lines}}
SELECT * FROM {{revenue_bridge}}
