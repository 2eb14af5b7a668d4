WITH stated AS (
    SELECT productos_ean, id_comercio,
           CASE WHEN trim(productos_descripcion, ' ') != '' THEN productos_descripcion END AS description,
           CASE WHEN trim(productos_marca, ' ') != '' THEN nullif(productos_marca, 'S/D') END AS brand
    FROM clean_prices WHERE productos_ean IS NOT NULL
), voted AS (
    SELECT *, count(description) OVER (PARTITION BY productos_ean, description) AS description_votes,
           count(brand) OVER (PARTITION BY productos_ean, brand) AS brand_votes
    FROM stated
)
SELECT productos_ean, first(description ORDER BY description_votes DESC, description) AS productos_descripcion,
       first(brand ORDER BY brand_votes DESC, brand) AS productos_marca,
       count(DISTINCT description) AS n_spellings, count(DISTINCT id_comercio) AS n_retailers, count(*) AS n_rows
FROM voted GROUP BY productos_ean
