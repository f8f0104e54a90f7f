WITH openers AS (
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type)
)
SELECT
    user_id,
    row_number() OVER person AS version_number,
    event_type AS user_state,
    ts AS valid_from,
    lead(ts) OVER person AS valid_to,
    date_sub('hour', valid_from, valid_to) AS hours_in_state,
    valid_to IS NULL AS is_current
FROM openers
WINDOW person AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)
