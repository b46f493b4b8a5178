-- The distinct combinations of the ten source columns.
SELECT DISTINCT * EXCLUDE (line_seq, received_at) FROM invoice_lines
