SELECT retailer AS id_comercio, count(*) AS n_rows,
       count(*) FILTER (raw) AS n_matched_raw, count(*) FILTER (clean) AS n_matched_clean,
       count(*) FILTER (clean AND NOT raw) AS n_gained, count(*) FILTER (raw AND NOT clean) AS n_lost
FROM (
    SELECT retailer,
           EXISTS (FROM comercios c WHERE c.id_comercio = p.id_comercio AND c.id_bandera = p.id_bandera) AS raw,
           EXISTS (FROM clean_retailers c WHERE c.id_comercio = retailer AND c.id_bandera = banner) AS clean
    FROM (SELECT *, nullif(regexp_replace(id_comercio, '\.0$', ''), 'nan') AS retailer,
                 nullif(regexp_replace(id_bandera, '\.0$', ''), 'nan') AS banner
          FROM precios) p
)
GROUP BY ALL
