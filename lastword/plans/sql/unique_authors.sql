SELECT count(DISTINCT user_id) AS unique_authors FROM events
