SELECT id_comercio, verdict, count(*) AS n_rows, count(DISTINCT productos_ean) AS n_eans
FROM (
    SELECT *, CASE
        WHEN productos_ean IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(productos_ean, '[0-9]{8}|[0-9]{12,14}') THEN 'malformed'
        WHEN list_sum(list_transform(string_split(reverse(productos_ean), ''),
                                     lambda digit, place: try_cast(digit AS INT) * (3 - place % 2 * 2))) % 10 != 0
            THEN 'bad_check_digit'
        ELSE 'valid' END AS verdict
    FROM clean_prices
)
GROUP BY ALL
