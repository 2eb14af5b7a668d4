WITH tickets AS (
    SELECT comercio_bandera_nombre, productos_precio_lista AS listed, unnest([1, 2]) AS promo,
           unnest([productos_precio_unitario_promo1, productos_precio_unitario_promo2]) AS ticket
    FROM clean_prices JOIN chain_banners USING (id_comercio, id_bandera)
    WHERE productos_precio_lista > 0
)
SELECT comercio_bandera_nombre, promo, count(*) AS n_rows,
       count(*) FILTER (ticket > 0 AND ticket < listed) AS n_discounted,
       count(*) FILTER (ticket <= 0 OR ticket >= listed) AS n_not_discounts,
       avg(1 - ticket::DOUBLE / listed::DOUBLE) FILTER (ticket > 0 AND ticket < listed) AS mean_discount
FROM tickets GROUP BY ALL
