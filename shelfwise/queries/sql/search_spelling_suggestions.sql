WITH vocabulary AS (
    SELECT suggestion, count(*) AS weight
    FROM (SELECT unnest(words) AS suggestion FROM text_words SEMI JOIN precios ON text = productos_descripcion)
    GROUP BY ALL
), unknown_words AS (
    SELECT word, count(*) AS n_searches
    FROM (SELECT unnest(words) AS word FROM searches JOIN text_words ON texto = text)
    WHERE word NOT IN (SELECT suggestion FROM vocabulary)
    GROUP BY ALL
), pairs AS (
    -- levenshtein counts bytes, so each wide character of a pair first gets an unused one-byte stand-in.
    SELECT *, array_to_string(list_distinct(regexp_extract_all(word || suggestion, '[^a-z0-9]')), '') AS wide
    FROM unknown_words JOIN vocabulary ON abs(length(word) - length(suggestion)) <= 2
), measured AS (
    SELECT word, suggestion, weight, levenshtein(
               translate(word, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               translate(suggestion, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance
    FROM pairs WHERE distance <= 2
)
SELECT word, n_searches, suggestion, distance
FROM unknown_words LEFT JOIN measured USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, weight DESC, suggestion) = 1
