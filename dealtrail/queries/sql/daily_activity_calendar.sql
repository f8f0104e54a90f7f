WITH versions AS (
    SELECT *, start_date = min(start_date) OVER (PARTITION BY deal_id) AS is_first_day
    FROM (${dated_versions})
),
calendar AS (
    SELECT first_date + unnest(range(DATE '2024-05-01' - first_date))::INT AS calendar_date
    FROM (SELECT min(start_date) AS first_date FROM versions)
)
SELECT
    calendar_date,
    count(start_date) AS versions_started,
    count(DISTINCT deal_id) AS deals_changed,
    count(DISTINCT deal_id) FILTER (is_first_day) AS deals_started,
    (sum(deals_started) OVER (ORDER BY calendar_date))::BIGINT AS deals_to_date
FROM calendar
LEFT JOIN versions ON start_date = calendar_date
GROUP BY calendar_date
