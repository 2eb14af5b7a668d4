SELECT search_date,
       row_number() OVER (PARTITION BY search_date ORDER BY n_searches DESC, search_text)::INT AS position,
       search_text, n_searches
FROM (
    SELECT make_timestamp(epoch_us(searched_at))::DATE AS search_date, search_text, count(*) AS n_searches
    FROM search_texts GROUP BY ALL
)
QUALIFY position <= 10
