WITH loaded AS (
    SELECT feed, load_date::DATE AS load_day, count(*) AS n FROM keyed_rows GROUP BY ALL
), normal AS (
    SELECT * FROM loaded WHERE n >= 10 AND load_day IS NOT NULL
), regular AS (
    SELECT feed, weekday(load_day), min(load_day) AS since
    FROM (
        SELECT feed, load_day
        FROM (SELECT feed, load_day + unnest([7, 14, 21, 28]) AS load_day FROM normal)
        GROUP BY ALL
        HAVING count(*) = 4
    )
    GROUP BY ALL
), due AS (
    SELECT feed, unnest(
        generate_series(since, (SELECT max(load_day) FROM normal), INTERVAL 7 DAYS)
    )::DATE AS load_day
    FROM regular
), usual AS (
    SELECT feed, due.load_day,
        list_min(list(n ORDER BY normal.load_day DESC)[:4]) AS usual_min,
        list_max(list(n ORDER BY normal.load_day DESC)[:4]) AS usual_max
    FROM due JOIN normal USING (feed)
    WHERE normal.load_day < due.load_day AND weekday(normal.load_day) = weekday(due.load_day)
    GROUP BY ALL
)
SELECT feed, load_day, coalesce(n, 0) AS row_count, usual_min, usual_max,
    CASE
        WHEN n IS NULL THEN 'missing'
        WHEN n * 2 < usual_min THEN 'low'
        WHEN n > usual_max * 2 THEN 'high'
    END AS finding
FROM usual LEFT JOIN loaded USING (feed, load_day)
WHERE finding IS NOT NULL
