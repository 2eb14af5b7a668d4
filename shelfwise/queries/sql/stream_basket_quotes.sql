SELECT basket_id,
       CASE WHEN coalesce(len(eans), 0) = 0 THEN 'empty' WHEN list_unique(eans) != len(eans) THEN 'invalid'
            WHEN total_carrito IS NULL THEN 'uncovered' ELSE 'quoted' END AS status,
       coalesce(n_chains, 0) AS n_chains, comercio_bandera_nombre, total_carrito
FROM (SELECT DISTINCT * FROM baskets) LEFT JOIN basket_winners USING (basket_id)
