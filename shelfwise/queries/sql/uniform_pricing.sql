SELECT comercio_bandera_nombre, count(*) AS n_products, count(*) FILTER (n_prices = 1) AS n_uniform,
       sum(n_at_mode) / sum(n_stores) AS modal_share
FROM (
    SELECT comercio_bandera_nombre, productos_ean, count(*) AS n_stores, count(DISTINCT price) AS n_prices,
           list_max(map_values(histogram(price))) AS n_at_mode
    FROM store_prices JOIN chain_banners USING (id_comercio, id_bandera)
    GROUP BY ALL HAVING n_stores > 1
)
GROUP BY ALL
