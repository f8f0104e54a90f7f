SELECT
    to_timestamp(epoch(start_date)) AS period_start,
    to_timestamp(epoch(start_date + 7)) AS period_end,
    deal_vertical,
    count(*) FILTER (outcome = 'created') AS creations,
    count(*) FILTER (outcome = 'Won') AS wins,
    count(*) FILTER (outcome = 'Lost') AS losses,
    coalesce(sum(deal_value) FILTER (outcome = 'Won'), 0) AS won_value
FROM (
    SELECT
        *,
        if(event_type = 'deal_created', 'created', new_stage) AS outcome,
        make_timestamp(epoch_us(event_timestamp))::DATE - unnest(range(7))::INT AS start_date
    FROM staged_deal_events
    WHERE event_timestamp IS NOT NULL AND (
        event_type = 'deal_created'
        OR (event_type IN ('stage_changed', 'deal_lost') AND new_stage IN ('Won', 'Lost'))
    )
)
GROUP BY start_date, deal_vertical
