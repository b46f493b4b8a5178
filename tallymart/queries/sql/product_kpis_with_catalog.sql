-- Lifetime product KPIs, named from the catalog.
WITH names AS (
    SELECT
        upper(replace(
            nullif(regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), 'ß', 'SS'
        )) AS stock_code,
        nullif(regexp_replace(catalog_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS name
    FROM product_catalog
), chosen AS (
    SELECT stock_code, min(name) AS name, count(DISTINCT name) AS names FROM names GROUP BY stock_code
)
SELECT kpis.* REPLACE (chosen.name AS description_mode), coalesce(chosen.names, 0) AS catalog_names
FROM {{product_kpis}} AS kpis LEFT JOIN chosen USING (stock_code)
