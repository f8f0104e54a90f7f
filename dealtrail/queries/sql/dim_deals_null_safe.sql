WITH openers AS (
    SELECT *, (deal_owner, deal_name, deal_value, new_stage, deal_vertical) AS state
    FROM (${placeable_events})
    QUALIFY step = 1 OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY deal_id ORDER BY step)
)
SELECT
    deal_id,
    row_number() OVER deal AS version_number,
    deal_owner, deal_name, deal_value, new_stage AS deal_stage, deal_vertical,
    event_timestamp AS valid_from,
    lead(event_timestamp) OVER deal AS valid_to,
    valid_to IS NULL AS is_current
FROM openers
WINDOW deal AS (PARTITION BY deal_id ORDER BY step)
