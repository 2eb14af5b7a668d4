SELECT row_id, received_at, id_comercio, productos_ean, productos_precio_lista,
       min(productos_precio_lista) OVER (
           PARTITION BY id_comercio, productos_ean ORDER BY received_at, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
FROM clean_history
WHERE id_comercio || productos_ean IS NOT NULL AND productos_precio_lista > 0
QUALIFY productos_precio_lista < previous_low
