SELECT archive_id, feed_date, file_name,
       'precios_' || ['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo'][isodow(feed_date)]
           || '.zip' AS expected_name,
       file_name = expected_name AS name_matches
FROM feed_archives
