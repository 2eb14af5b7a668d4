-- Table expressions that several statements share, separated by empty lines.
clean_prices AS (
    SELECT nullif(regexp_replace(COLUMNS('^(id_.*|productos_ean)$'), '\.0$', ''), 'nan'),
           * EXCLUDE (id_comercio, id_bandera, id_sucursal, id_producto, productos_ean)
    FROM precios
)

clean_history AS (
    SELECT nullif(regexp_replace(COLUMNS('^(id_.*|productos_ean)$'), '\.0$', ''), 'nan'),
           * EXCLUDE (id_comercio, id_bandera, id_sucursal, productos_ean)
    FROM price_history
)

clean_stores AS (
    SELECT nullif(regexp_replace(COLUMNS('^id_.*$'), '\.0$', ''), 'nan'),
           * EXCLUDE (id_comercio, id_bandera, id_sucursal)
    FROM sucursales
)

clean_retailers AS (
    SELECT nullif(regexp_replace(COLUMNS('^id_.*$'), '\.0$', ''), 'nan'), comercio_bandera_nombre FROM comercios
)

shown_prices AS (
    SELECT id_comercio, id_bandera, id_sucursal, productos_ean, productos_descripcion, productos_precio_lista
    FROM clean_prices
)

stored_prices AS (
    SELECT productos_ean, id_comercio, id_bandera, id_sucursal, productos_precio_lista, productos_precio_referencia,
           productos_descripcion, productos_precio_unitario_promo1, productos_precio_unitario_promo2
    FROM clean_prices
)

chain_banners AS (
    SELECT DISTINCT * FROM clean_retailers
)

usable_prices AS (
    SELECT * FROM clean_prices WHERE productos_ean IS NOT NULL AND productos_precio_lista > 0
)

chain_prices AS (
    SELECT * FROM usable_prices JOIN chain_banners USING (id_comercio, id_bandera)
)

best_prices AS (
    SELECT comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS precio_minimo
    FROM chain_prices GROUP BY ALL
)

spelling_prices AS (
    SELECT comercio_bandera_nombre, productos_ean, productos_descripcion, min(productos_precio_lista) AS precio_minimo
    FROM chain_prices GROUP BY ALL
)

store_prices AS (
    SELECT id_comercio, id_bandera, id_sucursal, productos_ean, min(productos_precio_lista) AS price
    FROM usable_prices WHERE id_comercio || id_bandera || id_sucursal IS NOT NULL GROUP BY ALL
)

default_basket AS (
    SELECT unnest(['2000000000015', '2000000000022', '2000000000039']) AS productos_ean
)

staples AS (
    FROM default_basket UNION ALL SELECT unnest(['2000000000046', '2000000000053', '2000000000060'])
)

staple_totals AS (
    SELECT comercio_bandera_nombre, round(sum(precio_minimo), 2)::DECIMAL(28, 2) AS total_carrito,
           count(*) AS productos_encontrados
    FROM best_prices JOIN staples USING (productos_ean) GROUP BY ALL
)

spellings AS (
    SELECT DISTINCT productos_ean, productos_descripcion FROM clean_prices WHERE productos_ean IS NOT NULL
)

pack_sizes AS (
    SELECT productos_descripcion,
           CASE WHEN size.unit[1] IN ('k', 'g') THEN 'kg' WHEN size.unit[1] = 'u' THEN 'un' ELSE 'l' END AS measure,
           try_cast(replace(size.amount, ',', '.') AS DOUBLE)
               / if(size.unit IN ('g', 'gr', 'grs', 'ml', 'cc'), 1000, 1) AS quantity
    FROM (SELECT DISTINCT productos_descripcion, regexp_extract(
              ' ' || lower(regexp_replace(productos_descripcion, '[^ -~]', '?', 'g')) || ' ',
              '.*[^a-z0-9.,]([0-9]+(?:[.,][0-9]+)?) *(kg|k|g|gr|grs|l|lt|lts|ml|cc|u|un|unid)[^a-z0-9]',
              ['amount', 'unit']) AS size
          FROM precios)
    WHERE quantity > 0
)

prices_against_median AS (
    SELECT *, CASE WHEN productos_precio_lista >= median_price::DECIMAL(28, 4) * 10 THEN 'high'
                   WHEN productos_precio_lista::DECIMAL(28, 4) * 10 <= median_price THEN 'low' END AS direction
    FROM usable_prices
    LEFT JOIN (SELECT productos_ean, list_sort(list(productos_precio_lista))[(count(*) + 1) // 2] AS median_price
               FROM usable_prices GROUP BY productos_ean HAVING count(*) >= 5) USING (productos_ean)
)

search_texts AS (
    SELECT *, lower(regexp_replace(texto, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')) AS search_text
    FROM searches WHERE search_text != ''
)

phrase_matches AS (
    SELECT * FROM (SELECT DISTINCT search_text FROM search_texts)
    JOIN spellings ON lower(productos_descripcion) LIKE '%' || search_text || '%'
)

-- The words of every description and of every searched text.
text_words AS (
    SELECT text, list_distinct(regexp_extract_all(lower(strip_accents(text)), '[\p{L}\p{Nd}]+')) AS words
    FROM (SELECT productos_descripcion AS text FROM precios UNION SELECT texto FROM searches)
)

listing_rows AS (
    SELECT * FROM clean_history WHERE id_comercio || id_bandera || id_sucursal || productos_ean IS NOT NULL
)

counted_days AS (
    SELECT * FROM listing_rows
    QUALIFY productos_precio_lista > 0 AND 1 = row_number() OVER (
        PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean, feed_date
        ORDER BY received_at DESC, row_id DESC)
)

current_rows AS (
    SELECT * FROM listing_rows
    QUALIFY productos_precio_lista > 0 AND 1 = row_number() OVER (
        PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean
        ORDER BY feed_date DESC, received_at DESC, row_id DESC)
)

basket_sets AS (
    SELECT DISTINCT basket_id, unnest(list_distinct(eans)) AS productos_ean FROM baskets
)

basket_items AS (
    SELECT basket_id, created_at, len(eans) AS n_items, unnest(eans) AS productos_ean,
           generate_subscripts(eans, 1) AS item_pos
    FROM (SELECT DISTINCT * FROM baskets) WHERE list_unique(eans) = len(eans)
)

basket_totals AS (
    SELECT basket_id, comercio_bandera_nombre, round(sum(precio_minimo), 2)::DECIMAL(28, 2) AS total_carrito,
           n_items AS productos_encontrados
    FROM basket_items JOIN best_prices USING (productos_ean)
    GROUP BY basket_id, comercio_bandera_nombre, n_items HAVING count(*) = n_items
)

basket_winners AS (
    SELECT basket_id, count(*) OVER (PARTITION BY basket_id) AS n_chains, comercio_bandera_nombre, total_carrito
    FROM basket_totals
    QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY total_carrito, comercio_bandera_nombre) = 1
)

-- The non-empty lines of the uploaded files; row 0 is the header.
upload_lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no, line
    FROM (SELECT file_id, regexp_replace(unnest(lines), '\r?\n$', '') AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT file_id, regexp_extract_all(
                    regexp_replace(content, '^\x{FEFF}', ''),
                    '(?:"(?:[^"]|"")*"?)?[^|\n]*(?:\|(?:"(?:[^"]|"")*"?)?[^|\n]*)*\n?') AS lines
                FROM feed_files))
    WHERE line != ''
)

upload_fields AS (
    SELECT file_id, row_no, column_pos, regexp_full_match(raw, '"(?:[^"]|"")*') AS left_open,
           replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
               || regexp_replace(raw, '^"(?:[^"]|"")*"', '') AS text
    FROM (SELECT file_id, row_no, unnest(fields) AS raw, generate_subscripts(fields, 1) AS column_pos
          FROM (SELECT *, regexp_extract_all('|' || line, '\|((?:"(?:[^"]|"")*"?)?[^|]*)', 1) AS fields
                FROM upload_lines))
)

upload_headers AS (
    SELECT file_id, column_pos, text AS header,
           lower(regexp_replace(text, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')) AS column_name
    FROM upload_fields WHERE row_no = 0
)

damaged_uploads AS (
    SELECT file_id FROM upload_headers GROUP BY file_id, column_name HAVING count(*) > 1
    UNION SELECT file_id FROM upload_fields WHERE left_open
    UNION SELECT file_id FROM upload_fields ANTI JOIN upload_headers USING (file_id, column_pos)
)

-- The records of the undamaged uploads: their values by column name, as sent and as clean identifiers.
upload_records AS (
    SELECT file_id, landed_at, lower(string_split(file_path, '/')[-1]) AS base_name, row_no,
           map_from_entries(list((column_name, value))) AS sent,
           map_from_entries(list((column_name, nullif(regexp_replace(value, '\.0$', ''), 'nan')))) AS ids
    FROM (SELECT *, CASE WHEN text NOT IN (
                  '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',
                  '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN text END AS value
          FROM upload_fields WHERE row_no > 0)
    JOIN upload_headers USING (file_id, column_pos)
    JOIN feed_files USING (file_id)
    ANTI JOIN damaged_uploads USING (file_id)
    GROUP BY ALL
)
