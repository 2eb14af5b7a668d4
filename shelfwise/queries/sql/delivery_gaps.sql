WITH calendar AS (
    SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS feed_date FROM price_history
), expected AS (
    SELECT * FROM (SELECT DISTINCT id_comercio FROM clean_history WHERE id_comercio IS NOT NULL), calendar
)
SELECT id_comercio, feed_date, count(row_id) AS n_rows,
       count(*) FILTER (epoch_us(received_at) >= epoch_us(feed_date + 1)) AS n_late_rows,
       count(DISTINCT [id_bandera, id_sucursal]) FILTER (id_bandera || id_sucursal IS NOT NULL) AS n_stores,
       min(received_at) AS first_received_at,
       CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows = n_late_rows THEN 'late' ELSE 'on_time' END AS status
FROM expected LEFT JOIN clean_history USING (id_comercio, feed_date)
GROUP BY id_comercio, feed_date
