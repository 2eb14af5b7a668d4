SELECT * FROM spelling_prices
