SELECT * FROM shown_prices SEMI JOIN default_basket USING (productos_ean)
