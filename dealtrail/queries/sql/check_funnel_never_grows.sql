SELECT
    *,
    lead(deal_entered) OVER (PARTITION BY is_overall, deal_vertical ORDER BY
        list_position(['Enquiry', 'Quoted', 'Won', 'Invoiced'], stage)
    ) AS next_stage_entered
FROM (SELECT is_overall, deal_vertical, stage, deals AS deal_entered FROM (${funnel_reach}))
QUALIFY next_stage_entered > deal_entered
