SELECT id_comercio,
       CASE WHEN id_comercio IS NULL OR id_bandera IS NULL THEN 'no_retailer_key'
            WHEN known IS NULL THEN 'unknown_retailer'
            WHEN productos_ean IS NULL THEN 'no_ean'
            WHEN productos_precio_lista IS NULL THEN 'no_price'
            WHEN productos_precio_lista <= 0 THEN 'price_not_positive'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows
FROM clean_prices
LEFT JOIN (SELECT DISTINCT id_comercio, id_bandera, true AS known FROM clean_retailers) USING (id_comercio, id_bandera)
GROUP BY ALL
