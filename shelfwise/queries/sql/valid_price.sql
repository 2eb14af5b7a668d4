SELECT * FROM shown_prices WHERE productos_precio_lista > 0
