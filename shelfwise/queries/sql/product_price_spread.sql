SELECT productos_ean, count(*) AS n_stores, min(price) AS precio_minimo,
       list_sort(list(price))[(count(*) + 1) // 2] AS median_price, max(price) AS precio_maximo,
       avg(price) AS mean_price, max(price)::DOUBLE / min(price)::DOUBLE AS spread
FROM store_prices GROUP BY productos_ean
