SELECT
    total_deals,
    won_deals,
    if(total_deals = 0, 0, 100 * won_deals / total_deals) AS win_rate,
    total_weighted_value,
    open_weighted_value,
    open_value
FROM (
    SELECT
        coalesce(sum(total_deals), 0)::BIGINT AS total_deals,
        coalesce(sum(won_deals), 0)::BIGINT AS won_deals,
        coalesce(sum(open_value), 0)::DOUBLE AS open_value
    FROM (${rep_performance})
) POSITIONAL JOIN (
    SELECT
        coalesce(sum(weighted_value), 0)::DOUBLE AS total_weighted_value,
        coalesce(sum(weighted_value) FILTER (stage_order <= 2), 0)::DOUBLE AS open_weighted_value
    FROM (${revenue_forecast})
)
