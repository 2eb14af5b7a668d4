SELECT productos_ean, count(*) AS approx_baskets, (SELECT count(DISTINCT basket_id) FROM basket_sets) AS total_baskets
FROM basket_sets
GROUP BY productos_ean HAVING approx_baskets * 100 >= total_baskets
