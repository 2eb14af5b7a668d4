WITH votes AS (
    SELECT id_comercio, id_producto, productos_ean, count(*) AS n
    FROM clean_prices WHERE id_comercio || id_producto IS NOT NULL GROUP BY ALL
)
SELECT id_comercio, id_producto, lacking.n AS n_missing, given.productos_ean AS recovered_ean,
       coalesce(given.n, 0) AS n_votes
FROM (FROM votes WHERE productos_ean IS NULL) lacking
LEFT JOIN (FROM votes WHERE productos_ean IS NOT NULL) given USING (id_comercio, id_producto)
QUALIFY row_number() OVER (PARTITION BY id_comercio, id_producto ORDER BY given.n DESC, given.productos_ean) = 1
