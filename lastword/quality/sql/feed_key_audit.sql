WITH dated AS (
    SELECT *, load_date IS NOT DISTINCT FROM max(load_date) OVER by_key AS is_latest
    FROM keyed_rows
    WINDOW by_key AS (PARTITION BY feed, business_key)
), per_key AS (
    SELECT feed, business_key, count(*) AS n,
        count(DISTINCT (load_date, content)) AS variants,
        count(*) FILTER (load_date IS NULL) AS undated,
        count(DISTINCT content) FILTER (is_latest) AS rivals,
        from_json(business_key, '["VARCHAR"]') AS parts
    FROM dated
    GROUP BY feed, business_key
)
SELECT feed,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n - variants), 0)::BIGINT AS repeated_rows,
    count(n) AS key_count,
    coalesce(sum(n) FILTER (list_count(parts) < len(parts)), 0)::BIGINT AS null_key_rows,
    coalesce(sum(undated), 0)::BIGINT AS undated_rows,
    coalesce(max(n), 0) AS max_versions,
    count(*) FILTER (rivals > 1) AS tied_keys
FROM feed_names LEFT JOIN per_key USING (feed)
GROUP BY feed
