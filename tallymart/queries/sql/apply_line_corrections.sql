-- The raw lines with each one's latest correction applied.
WITH winners AS (
    SELECT * FROM line_corrections
    QUALIFY row_number() OVER (PARTITION BY line_seq ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT * EXCLUDE (received_at), 'original' AS origin, NULL::BIGINT AS correction_id
FROM invoice_lines ANTI JOIN winners USING (line_seq)
UNION ALL BY NAME
SELECT
    * EXCLUDE (corrected_at, is_delete),
    if(line_seq IN (SELECT line_seq FROM invoice_lines), 'updated', 'inserted') AS origin
FROM winners
WHERE NOT is_delete
