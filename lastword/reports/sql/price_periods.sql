-- The current prices that can apply to a day, with their first and last day.
SELECT p.*, starts.day AS first_day, ends.day AS last_day
FROM price_current AS p
JOIN valid_days AS starts ON starts.id = start_date_id
JOIN valid_days AS ends ON ends.id = coalesce(end_date_id, 99991231)
WHERE price IS NOT NULL
