WITH RECURSIVE stages AS (SELECT unnest(['Enquiry', 'Quoted', 'Won', 'Invoiced', 'Lost']) AS stage),
tuesdays AS MATERIALIZED (
    FROM (${daily_deal_snapshot})
    JOIN stages ON stage = deal_stage
    WHERE deal_id IS NOT NULL AND dayname(snapshot_date) = 'Tuesday'
),
chances AS MATERIALIZED (
    SELECT
        this.stage, later.stage AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY this.stage) AS chance
    FROM tuesdays AS this
    JOIN tuesdays AS later
        ON later.deal_id = this.deal_id AND later.snapshot_date = this.snapshot_date + 7
    GROUP BY this.stage, later.stage
),
weeks(weeks_ahead, stage, deals, amount) AS (
    SELECT 0, stage, count(*)::DOUBLE, sum(greatest(deal_value, 0))::DOUBLE
    FROM tuesdays WHERE snapshot_date = DATE '2024-04-30' GROUP BY stage
    UNION ALL
    SELECT
        weeks_ahead + 1, coalesce(target, stage), sum(deals * coalesce(chance, 1)),
        sum(amount * coalesce(chance, 1))
    FROM weeks LEFT JOIN chances USING (stage) WHERE weeks_ahead < 12 GROUP BY 1, 2
)
SELECT weeks_ahead, stage, coalesce(deals, 0) AS expected_deals, coalesce(amount, 0)
    AS expected_value
FROM (SELECT unnest(range(13))::INT AS weeks_ahead, stage FROM stages)
LEFT JOIN weeks USING (weeks_ahead, stage)
