SELECT avg(value) FILTER (isfinite(value)) AS average_upvotes FROM events
