SELECT comercio_bandera_nombre, productos_encontrados, total_carrito,
       (SELECT coalesce(list(productos_ean ORDER BY productos_ean), [])
        FROM staples
        WHERE productos_ean NOT IN (
            SELECT productos_ean FROM best_prices b
            WHERE b.comercio_bandera_nombre IS NOT DISTINCT FROM t.comercio_bandera_nombre)) AS missing_eans
FROM staple_totals t
