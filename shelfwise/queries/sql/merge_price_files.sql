WITH records AS (
    SELECT file_id, landed_at, ids['id_comercio'] AS id_comercio, ids['id_bandera'] AS id_bandera,
           ids['id_sucursal'] AS id_sucursal, ids['productos_ean'] AS productos_ean,
           try_cast(regexp_extract(sent['productos_precio_lista'],
                                   '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
                    AS DECIMAL(18, 4)) AS new_price
    FROM upload_records WHERE contains(base_name, 'productos')
), updates AS (
    SELECT * FROM records
    WHERE new_price > 0 AND id_comercio || id_bandera || id_sucursal || productos_ean IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean ORDER BY landed_at DESC, file_id DESC, new_price)
)
SELECT id_comercio, id_bandera, id_sucursal, productos_ean, coalesce(new_price, price) AS productos_precio_lista,
       price AS previous_price, file_id,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN price IS NULL THEN 'inserted'
            WHEN price = new_price THEN 'confirmed' ELSE 'updated' END AS action
FROM store_prices FULL JOIN updates USING (id_comercio, id_bandera, id_sucursal, productos_ean)
