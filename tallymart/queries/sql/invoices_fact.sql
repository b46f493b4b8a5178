-- One row per invoice number with sale lines.
SELECT * EXCLUDE (is_return) FROM {{document_totals}} WHERE NOT is_return
