SELECT archive_id, first(archive_id) OVER arrivals AS first_archive_id, row_number() OVER arrivals > 1 AS is_repeat,
       count(*) OVER (PARTITION BY content) AS n_copies, (feed_date - first(feed_date) OVER arrivals)::INT AS days_apart
FROM feed_archives
WINDOW arrivals AS (PARTITION BY content ORDER BY landed_at, archive_id)
