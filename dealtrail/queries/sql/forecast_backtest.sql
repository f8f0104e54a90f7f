WITH states AS (${daily_deal_snapshot})
SELECT
    past.snapshot_date AS report_date,
    past.deal_stage,
    count(*) AS deal_count,
    round(coalesce(sum(past.deal_value * weight), 0), 2)::DECIMAL(38, 2) AS forecast_value,
    count(*) FILTER (outcome.deal_stage = 'Invoiced') AS invoiced_deals,
    count(*) FILTER (outcome.deal_stage = 'Lost') AS lost_deals,
    coalesce(sum(outcome.deal_value) FILTER (outcome.deal_stage = 'Invoiced'), 0) AS invoiced_value,
    invoiced_deals / deal_count AS invoiced_share,
    forecast_value - invoiced_value AS forecast_error
FROM states AS past
JOIN (${stage_weights}) ON stage = past.deal_stage AND stage <> 'Invoiced'
JOIN states AS outcome ON outcome.deal_id = past.deal_id
    AND outcome.snapshot_date = DATE '2024-04-30'
WHERE past.snapshot_date
    IN (SELECT report_date FROM report_dates WHERE report_date < DATE '2024-04-30')
GROUP BY past.snapshot_date, past.deal_stage
