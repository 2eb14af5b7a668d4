SELECT row_number() OVER (ORDER BY productos_descripcion, productos_ean)::INT AS position, *
FROM spellings
QUALIFY position <= 30
