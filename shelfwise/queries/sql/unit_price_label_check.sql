SELECT id_comercio,
       CASE WHEN productos_precio_referencia IS NULL THEN 'no_label' WHEN quantity IS NULL THEN 'no_size'
            WHEN stated_over_true < 0.98 THEN 'too_low' WHEN stated_over_true > 1.02 THEN 'too_high'
            ELSE 'agrees' END AS verdict,
       count(*) AS n_rows
FROM (
    SELECT *, productos_precio_referencia::DOUBLE / productos_precio_lista::DOUBLE * quantity AS stated_over_true
    FROM clean_prices LEFT JOIN pack_sizes USING (productos_descripcion) WHERE productos_precio_lista > 0
)
GROUP BY ALL
