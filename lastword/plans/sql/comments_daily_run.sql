SELECT count(DISTINCT user_id) AS unique_authors,
    avg(value) FILTER (isfinite(value)) AS average_upvotes
FROM events
