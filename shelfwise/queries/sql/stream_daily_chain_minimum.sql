SELECT feed_date, comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS precio_minimo,
       count(*) AS n_rows
FROM clean_history JOIN chain_banners USING (id_comercio, id_bandera)
WHERE productos_ean IS NOT NULL AND productos_precio_lista > 0
GROUP BY ALL
