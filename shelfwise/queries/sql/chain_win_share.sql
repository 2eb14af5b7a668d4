SELECT comercio_bandera_nombre, count(*) AS n_covered, count(*) FILTER (excess = 0) AS n_won,
       n_won / (SELECT count(DISTINCT basket_id) FROM basket_totals) AS win_share,
       sum(excess)::DECIMAL(28, 2) AS total_excess
FROM (SELECT *, total_carrito - min(total_carrito) OVER (PARTITION BY basket_id) AS excess FROM basket_totals)
GROUP BY comercio_bandera_nombre
