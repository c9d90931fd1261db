SELECT feed, count(business_key) AS rows_read, count(DISTINCT business_key) AS rows_published,
    'input/' || feed || '/' || feed || '_current.parquet' AS target
FROM feed_names LEFT JOIN keyed_rows USING (feed)
GROUP BY feed
