-- The outcome of the lines received on each day.
SELECT
    received_at::DATE AS received_day,
    count(*) AS received,
    count(conformed.line_seq) AS kept,
    count(*) FILTER (stage = 'dropped') AS dropped,
    count(*) FILTER (stage = 'quarantined') AS quarantined,
    coalesce(sum(conformed.sales), 0)::DOUBLE AS net_sales
FROM invoice_lines
LEFT JOIN {{exact_lines}} AS conformed USING (line_seq)
LEFT JOIN {{rejected_lines}} AS rejected USING (line_seq)
GROUP BY received_day
