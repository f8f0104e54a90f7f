WITH deals AS (
    SELECT *, deal_stage IN ('Won', 'Invoiced') AS is_won FROM (${dim_deals}) WHERE is_current
),
owners AS (
    SELECT
        deal_owner,
        count(DISTINCT deal_id) AS deals,
        count(DISTINCT deal_id) FILTER (is_won) AS wins,
        sum((deal_value * 100)::BIGINT) FILTER (is_won) AS won_cents,
        count(deal_value) FILTER (is_won) AS won_amounts,
        sum(deal_value)::DECIMAL(20, 2) AS total_value,
        sum(if(is_won, deal_value, 0))::DECIMAL(22, 2) AS won_value,
        sum(if(deal_stage = 'Lost', deal_value, 0))::DECIMAL(22, 2) AS lost_value,
        sum(if(deal_stage IN ('Enquiry', 'Quoted'), deal_value, 0))::DECIMAL(22, 2) AS open_value
    FROM deals
    GROUP BY deal_owner
)
SELECT
    deal_owner,
    deals AS total_deals,
    wins AS won_deals,
    ((20000 * wins + deals) // (2 * nullif(deals, 0)) * 0.01)::DECIMAL(27, 2) AS win_rate,
    total_value, won_value, lost_value, open_value,
    coalesce((2 * won_cents + sign(won_cents) * won_amounts)
        // (2 * nullif(won_amounts, 0)) * 0.01, 0)
        ::DECIMAL(12, 2) AS avg_deal_value
FROM owners
