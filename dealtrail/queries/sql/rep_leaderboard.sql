SELECT
    row_number() OVER (ORDER BY reps.won_value DESC NULLS LAST, deal_owner NULLS FIRST)
        AS sort_position,
    deal_owner AS rep,
    total_deals AS deals,
    won_deals AS won,
    win_rate::DOUBLE AS win_rate_pct,
    won_value::DOUBLE AS won_value,
    open_value::DOUBLE AS open_value,
    avg_deal_value::DOUBLE AS avg_deal
FROM (${rep_performance}) AS reps
