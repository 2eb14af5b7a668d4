SELECT feed_date, id_comercio,
       count(*) FILTER (before IS NULL) AS n_added, count(*) FILTER (after IS NULL) AS n_dropped,
       count(*) FILTER (after > before) AS n_raised, count(*) FILTER (after < before) AS n_lowered,
       count(*) FILTER (after = before) AS n_same
FROM (SELECT *, productos_precio_lista AS after FROM counted_days)
FULL JOIN (SELECT * REPLACE (feed_date + 1 AS feed_date), productos_precio_lista AS before FROM counted_days)
    USING (id_comercio, id_bandera, id_sucursal, productos_ean, feed_date)
WHERE feed_date > (SELECT min(feed_date) FROM price_history) AND feed_date <= (SELECT max(feed_date) FROM price_history)
GROUP BY ALL
