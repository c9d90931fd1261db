WITH loads AS (
    SELECT feed, load_date, max(load_date) OVER (PARTITION BY feed) AS latest FROM keyed_rows
)
SELECT 'vw_' || feed_names.feed AS view_name,
    count(loads.feed) AS row_count,
    count(DISTINCT load_date) AS load_count,
    min(load_date) AS first_load,
    max(load_date) AS last_load,
    count(*) FILTER (load_date = latest) AS rows_in_last_load
FROM feed_names LEFT JOIN loads ON loads.feed = feed_names.feed
GROUP BY ALL
