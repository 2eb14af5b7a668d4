SELECT * FROM shown_prices WHERE productos_ean IS NOT NULL
