-- The distribution of each line amount, computed on whole ten-thousandths.
WITH amounts AS (
    SELECT
        unnest(['sales', 'cogs', 'gross_profit']) AS measure,
        round(unnest([sales, cogs, gross_profit]) * 10000) AS ticks
    FROM {{enrich_lines}}
)
SELECT
    measure,
    count(ticks) AS value_count,
    round_even(avg(ticks) / 10000 * 100, 0) / 100 AS mean_value,
    round_even(stddev_samp(ticks) / 10000 * 100, 0) / 100 AS std_dev,
    round_even(min(ticks) / 10000 * 100, 0) / 100 AS min_value,
    round_even(quantile_cont(ticks, 0.25) / 10000 * 100, 0) / 100 AS p25,
    round_even(quantile_cont(ticks, 0.5) / 10000 * 100, 0) / 100 AS p50,
    round_even(quantile_cont(ticks, 0.75) / 10000 * 100, 0) / 100 AS p75,
    round_even(max(ticks) / 10000 * 100, 0) / 100 AS max_value
FROM (VALUES ('sales'), ('cogs'), ('gross_profit')) AS measures (measure) LEFT JOIN amounts USING (measure)
GROUP BY measure
