-- Hundredths of a day are worked out in whole numbers, so that halves round up exactly.
SELECT
    from_stage AS stage,
    coalesce(list_position(['Enquiry', 'Quoted', 'Won', 'Invoiced'], from_stage), 99)
        AS stage_order,
    count(DISTINCT deal_id) AS deal_count,
    (100 * sum(hours) + 12 * count(hours)) // (24 * nullif(count(hours), 0)) / 100 AS avg_days,
    ((100 * median(hours))::BIGINT + 12) // 24 / 100 AS median_days,
    (100 * min(hours) + 12) // 24 / 100 AS min_days,
    (100 * max(hours) + 12) // 24 / 100 AS max_days,
    2 * median(hours) * count(median(hours)) OVER () > 3 * sum(median(hours)) OVER ()
        AS is_bottleneck
FROM (SELECT *, hours_in_stage AS hours FROM (${stage_transitions}))
GROUP BY from_stage
