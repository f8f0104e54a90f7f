WITH sundays AS (
    SELECT
        snapshot_date, deal_id, coalesce(deal_stage, '') AS stage,
        stage IN ('Enquiry', 'Quoted') AS is_open,
        if(is_open, coalesce(deal_value, 0), 0) AS open_value
    FROM (${daily_deal_snapshot})
    WHERE deal_id IS NOT NULL AND dayname(snapshot_date) = 'Sunday'
),
pairs AS (
    SELECT
        this.*, coalesce(earlier.is_open, false) AS was_open, coalesce(earlier.open_value, 0)
            AS old_value
    FROM sundays AS this
    LEFT JOIN sundays AS earlier
        ON earlier.deal_id = this.deal_id AND earlier.snapshot_date = this.snapshot_date - 7
)
SELECT
    snapshot_date AS week_end,
    sum(old_value) AS opening_value,
    sum(if(was_open, 0, open_value)) AS added_value,
    sum(if(was_open AND is_open, open_value - old_value, 0)) AS repriced_value,
    sum(if(stage IN ('Won', 'Invoiced'), old_value, 0)) AS won_value,
    sum(if(stage = 'Lost', old_value, 0)) AS lost_value,
    sum(if(is_open OR stage IN ('Won', 'Invoiced', 'Lost'), 0, old_value)) AS other_value,
    sum(open_value) AS closing_value
FROM pairs
GROUP BY snapshot_date
