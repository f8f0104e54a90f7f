WITH days AS (SELECT DISTINCT report_date FROM report_dates WHERE report_date IS NOT NULL),
weighted AS (
    SELECT
        *,
        make_timestamp(epoch_us(_kafka_timestamp))::DATE AS arrival_date,
        {'stage': new_stage, 'amount': deal_value, 'weighted': deal_value * weight} AS state
    FROM (${placeable_events})
    LEFT JOIN (${stage_weights}) ON stage = new_stage
),
deals AS (
    SELECT
        report_date,
        arg_max(state, step) FILTER (arrival_date <= report_date) AS reported,
        arg_max(state, step) AS restated
    FROM days
    JOIN weighted ON event_date <= report_date
    GROUP BY report_date, deal_id
)
SELECT
    report_date,
    count(reported) AS reported_deals,
    count(restated) AS restated_deals,
    count(*) FILTER (reported IS DISTINCT FROM restated) AS changed_deals,
    round(coalesce(sum(reported.weighted), 0), 2)::DECIMAL(38, 2) AS reported_value,
    round(coalesce(sum(restated.weighted), 0), 2)::DECIMAL(38, 2) AS restated_value
FROM days
LEFT JOIN deals USING (report_date)
GROUP BY report_date
