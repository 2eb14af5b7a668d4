SELECT chain_a, chain_b, count(*) AS n_common, count(*) FILTER (a < b) AS n_a_cheaper,
       count(*) FILTER (b < a) AS n_b_cheaper, count(*) FILTER (a = b) AS n_equal,
       geomean(a::DOUBLE / b::DOUBLE) AS price_ratio
FROM best_prices first_chain (chain_a, productos_ean, a)
JOIN best_prices second_chain (chain_b, productos_ean, b) USING (productos_ean)
WHERE chain_a < chain_b OR (chain_a IS NOT NULL AND chain_b IS NULL)
GROUP BY chain_a, chain_b
