WITH visits AS (
    SELECT
        stage,
        TIMESTAMPTZ '2024-05-01 00:00:00Z' AS cutoff,
        coalesce(left_at < cutoff, false) AS has_ended,
        (epoch_us(least(left_at, cutoff)) - epoch_us(event_timestamp)) // 86400000000
            AS days_in_stage
    FROM (${stage_visits})
    WHERE event_timestamp < cutoff
),
lengths AS (
    SELECT
        stage,
        days_in_stage,
        (
            SELECT count(*) FROM visits AS other
            WHERE other.stage = visits.stage AND other.days_in_stage >= visits.days_in_stage
        ) AS at_risk,
        count(*) FILTER (has_ended) AS exits,
        count(*) FILTER (NOT has_ended) AS unfinished
    FROM visits
    GROUP BY stage, days_in_stage
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY stage ORDER BY days_in_stage) AS survival
FROM lengths
