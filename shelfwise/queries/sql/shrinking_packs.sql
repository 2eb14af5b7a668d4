WITH last_rows AS (
    FROM (SELECT nullif(regexp_replace(COLUMNS('^(id_.*|productos_ean)$'), '\.0$', ''), 'nan'),
                 * EXCLUDE (id_comercio, id_bandera, id_sucursal, productos_ean)
          FROM listing_history)
    WHERE id_comercio || id_bandera || id_sucursal || productos_ean IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean, feed_date
                               ORDER BY received_at DESC, row_id DESC) = 1
), sized AS (
    SELECT *, CASE WHEN size.unit[1] IN ('k', 'g') THEN 'kg' WHEN size.unit[1] = 'u' THEN 'un' ELSE 'l' END AS measure,
           try_cast(replace(size.amount, ',', '.') AS DECIMAL(34, 20))
               * if(size.unit IN ('g', 'gr', 'grs', 'ml', 'cc'), 1, 1000) AS thousandths
    FROM (SELECT *, regexp_extract(
              ' ' || lower(regexp_replace(productos_descripcion, '[^ -~]', '?', 'g')) || ' ',
              '.*[^a-z0-9.,]([0-9]+(?:[.,][0-9]+)?) *(kg|k|g|gr|grs|l|lt|lts|ml|cc|u|un|unid)[^a-z0-9]',
              ['amount', 'unit']) AS size
          FROM last_rows WHERE productos_precio_lista > 0)
    WHERE thousandths > 0
)
SELECT id_comercio, id_bandera, id_sucursal, productos_ean, feed_date, lag(feed_date) OVER listing AS previous_date, measure,
       lag(thousandths) OVER listing / 1000 AS previous_quantity, thousandths / 1000 AS quantity, productos_precio_lista,
       previous_quantity / quantity - 1 AS unit_price_rise
FROM sized WINDOW listing AS (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean ORDER BY feed_date)
QUALIFY measure = lag(measure) OVER listing AND productos_precio_lista = lag(productos_precio_lista) OVER listing
    AND thousandths < lag(thousandths) OVER listing
