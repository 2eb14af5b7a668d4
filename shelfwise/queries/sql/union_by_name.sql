SELECT * FROM clean_prices UNION ALL BY NAME SELECT * FROM clean_history
