WITH counted AS (
    SELECT productos_ean, count(basket_id) AS n_baskets, count(*) - count(basket_id) AS n_rows,
           lower(regexp_replace(productos_ean, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')) AS folded
    FROM (FROM basket_sets UNION ALL SELECT NULL, productos_ean FROM clean_prices) GROUP BY productos_ean
), barcodes AS (
    SELECT *, nullif(ltrim(regexp_replace(folded, '\.0$', ''), '0'), '') AS bare FROM counted
)
SELECT asked.productos_ean, asked.n_baskets,
       first(listed.productos_ean ORDER BY listed.n_rows DESC, listed.productos_ean) AS intended_ean
FROM barcodes AS asked LEFT JOIN barcodes AS listed ON asked.bare = listed.bare AND listed.n_rows > 0
WHERE asked.n_rows = 0 GROUP BY ALL
