-- The exact events and deals behind each funnel stage, per vertical and overall.
SELECT
    grouping(deal_vertical) = 1 AS is_overall, deal_vertical, stage,
    count(*) AS event_count, count(DISTINCT deal_id) AS deals
FROM (${stage_arrivals})
GROUP BY GROUPING SETS ((deal_vertical, stage), (stage))
