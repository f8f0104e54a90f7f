-- The versions that have a start, with the UTC days on which they start and end.
SELECT
    *,
    make_timestamp(epoch_us(valid_from))::DATE AS start_date,
    make_timestamp(epoch_us(valid_to))::DATE AS end_date
FROM (${dim_deals})
WHERE valid_from IS NOT NULL
