-- In cents, whose halves and quarters a double holds exactly.
WITH deals AS (
    SELECT
        deal_id, deal_vertical, deal_value, (deal_value * 100)::BIGINT AS cents,
        median(cents) OVER (PARTITION BY deal_vertical) AS centre
    FROM (${dated_versions})
    WHERE is_current AND deal_id IS NOT NULL AND deal_value IS NOT NULL
)
SELECT
    deal_id, deal_vertical, deal_value,
    centre / 100 AS median_value,
    spread / 100 AS median_deviation,
    (cents - centre) / spread AS outlier_score
FROM (SELECT *, median(abs(cents - centre)) OVER (PARTITION BY deal_vertical) AS spread FROM deals)
WHERE spread > 0 AND abs(cents - centre) > 10 * spread
