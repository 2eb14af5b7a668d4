SELECT comercio_bandera_nombre, shown_prices.* FROM shown_prices JOIN chain_banners USING (id_comercio, id_bandera)
