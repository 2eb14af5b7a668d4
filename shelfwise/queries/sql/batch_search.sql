SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY productos_descripcion, productos_ean)::INT AS position,
       productos_ean, productos_descripcion
FROM search_texts JOIN phrase_matches USING (search_text)
QUALIFY position <= coalesce(limite, 30)
