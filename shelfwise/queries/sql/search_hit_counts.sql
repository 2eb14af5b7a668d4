SELECT search_text, n_searches, count(productos_ean) AS n_hits, count(DISTINCT productos_ean) AS n_products
FROM (SELECT search_text, count(*) AS n_searches FROM search_texts GROUP BY ALL)
LEFT JOIN phrase_matches USING (search_text)
GROUP BY ALL
