-- One row per invoice number with return lines.
SELECT * EXCLUDE (is_return) FROM {{document_totals}} WHERE is_return
