WITH stays AS (
    FROM (${placeable_events})
    WHERE new_stage IN ('Enquiry', 'Quoted', 'Won', 'Invoiced', 'Lost')
    QUALIFY new_stage IS DISTINCT FROM lag(new_stage) OVER (PARTITION BY deal_id ORDER BY step)
),
deals AS (
    SELECT
        string_agg(new_stage, '>' ORDER BY first_step) AS route,
        max(visits) > 1 AS has_looped,
        (max(first_micros) - min(first_micros)) // 3600000000 AS hours
    FROM (
        SELECT
            deal_id, new_stage, count(*) AS visits, min(step) AS first_step,
            epoch_us(min(event_timestamp)) AS first_micros
        FROM stays
        GROUP BY ALL
    )
    GROUP BY deal_id
)
SELECT
    route,
    count(*) AS deal_count,
    deal_count / sum(deal_count) OVER () AS deal_share,
    count(*) FILTER (has_looped) AS looping_deals,
    median(hours) AS median_hours
FROM deals
GROUP BY route
