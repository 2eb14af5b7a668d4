SELECT row_number() OVER (ORDER BY productos_descripcion, productos_ean)::INT AS position, *
FROM spellings
WHERE productos_descripcion ILIKE '%leche entera%'
QUALIFY position <= 30
