SELECT * FROM staple_totals WHERE productos_encontrados = 6
