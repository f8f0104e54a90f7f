-- The rows of the win model, without its prediction.
SELECT
    deal_id,
    bool_or(new_stage <> 'Lost') FILTER (is_last AND new_stage IN ('Won', 'Invoiced', 'Lost'))
        AS is_won,
    CASE
        WHEN is_won IS NULL THEN 'unlabelled'
        WHEN min(event_date) FILTER (event_type = 'deal_created') < DATE '2024-03-01' THEN 'train'
        ELSE 'test'
    END AS data_split
FROM (${placeable_events})
GROUP BY deal_id
HAVING bool_or(event_type = 'deal_created')
