WITH snapshots AS (
    SELECT feed, business_key, arg_max(content, standing) AS due,
        arg_max(content, standing) FILTER (load_date < '2024-09-01') AS found
    FROM ranked_rows
    GROUP BY ALL
)
SELECT feed, count(found) AS rows_published, count(due) - count(found) AS missing_keys,
    0::BIGINT AS unknown_keys, 0::BIGINT AS repeated_keys,
    count(*) FILTER (found <> due) AS outdated_keys
FROM feed_names LEFT JOIN snapshots USING (feed)
GROUP BY ALL
