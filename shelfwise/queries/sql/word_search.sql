WITH asked AS (
    SELECT search_id, limite, words AS needed FROM searches JOIN text_words ON texto = text WHERE len(words) > 0
), described AS (
    SELECT productos_ean, words FROM spellings JOIN text_words ON productos_descripcion = text
), reach AS (
    SELECT productos_ean, count(DISTINCT id_comercio) AS n_retailers FROM clean_prices GROUP BY ALL
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY n_retailers DESC, productos_ean)::INT AS position,
       productos_ean, n_retailers
FROM (SELECT DISTINCT search_id, limite, productos_ean FROM asked JOIN described ON list_has_all(words, needed))
JOIN reach USING (productos_ean)
QUALIFY position <= coalesce(limite, 30)
