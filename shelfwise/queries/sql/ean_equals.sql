SELECT * FROM shown_prices WHERE productos_ean = '2000000000015'
