WITH starting AS (
    SELECT id_comercio, id_bandera, id_sucursal,
           min([sucursales_nombre, sucursales_tipo, sucursales_calle, sucursales_numero]) AS before
    FROM clean_stores GROUP BY ALL
), updates AS (
    SELECT ids['id_comercio'] AS id_comercio, ids['id_bandera'] AS id_bandera, ids['id_sucursal'] AS id_sucursal, file_id,
           [sent['sucursales_nombre'], sent['sucursales_tipo'], sent['sucursales_calle'], sent['sucursales_numero']] AS after
    FROM upload_records WHERE contains(base_name, 'sucursal')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_comercio, id_bandera, id_sucursal ORDER BY landed_at DESC, file_id DESC, row_no DESC)
)
SELECT id_comercio, id_bandera, id_sucursal,
       coalesce(after, before)[1] AS sucursales_nombre, coalesce(after, before)[2] AS sucursales_tipo,
       coalesce(after, before)[3] AS sucursales_calle, coalesce(after, before)[4] AS sucursales_numero, file_id,
       CASE WHEN after IS NULL THEN 'kept' WHEN before IS NULL THEN 'inserted'
            WHEN after IS NOT DISTINCT FROM before THEN 'confirmed' ELSE 'updated' END AS action
FROM starting FULL JOIN updates USING (id_comercio, id_bandera, id_sucursal)
WHERE id_comercio || id_bandera || id_sucursal IS NOT NULL
