SELECT * FROM shown_prices WHERE productos_descripcion ILIKE '%leche entera%'
